"""The operators applied to the tables of a data folder, with results that are easy to compare: ids, counts, digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsrec.llm import chat, languages, lexical, mixing, packing, pieces, repair, repeats, shingles, token_counts, vectors
from ratingsrec.llm.common import written


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document by profiles learned from labelled ones; a quarter is held out to measure accuracy."""
    docs = table(spark, data_dir, "documents")
    held_out = languages.held_out(F.col("doc_id"))
    profiles = languages.learn_profiles(docs.where(~held_out))
    return languages.predict_languages(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every tokenized piece of the documents in sequences of at most 2048 tokens."""
    pieces = packing.token_pieces(table(spark, data_dir, "documents"))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def remove_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that occur earlier in the corpus."""
    found = repeats.remove_repeats(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram-model tokens of every document."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"))


def link_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings of equal label with a cosine of 0.98 or more."""
    return vectors.near_duplicates(table(spark, data_dir, "embeddings"))


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share four fifths of their five-word shingles."""
    return shingles.similar_documents(table(spark, data_dir, "documents"))


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    rows = table(spark, data_dir, "embeddings")
    return vectors.nearest(rows.where("vec_id % 20 = 0"), rows)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the weighted mix takes of every document, over all epochs."""
    return (
        mixing.schedule(table(spark, data_dir, "documents"))
        .groupBy("doc_id")
        .agg(*(F.first(c).alias(c) for c in ("size", "source_size", "target")), F.sum("taken").alias("taken"))
    )


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's sentence pieces, and a digest of the text that they decode to."""
    found = pieces.decode(pieces.encode(table(spark, data_dir, "documents")))
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match every benchmark item best."""
    return lexical.best_documents(table(spark, data_dir, "benchmark"), table(spark, data_dir, "documents"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Digests of what reads back from the formatted conversations: their turns, and the text under the loss mask."""
    made = chat.format_branches(chat.reply_chain(conversations))
    read = made.select(
        "conv_id",
        chat.transcript(F.col("segments")).alias("formatted"),
        chat.read_loss(F.col("segments")).alias("loss"),
    ).withColumn("turns", chat.read_turns(F.col("formatted")))
    plain = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(plain, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def repair_digests(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired turns for all ``conv_ids``, also those without a turn left."""
    turns = repair.ordered(conversations)
    faults = written(repair.with_faults(turns), "faults")
    edits = written(repair.cheapest_edits(faults), "edits")
    numbered = turns.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).cast("long").alias("gaps")
    )
    kinds = ("blank", "duplicate", "truncated")
    counted = faults.groupBy("conv_id").agg(*(F.count_if(F.col("fault") == kind).alias(kind) for kind in kinds))
    found = (
        conv_ids.select("conv_id")
        .distinct()
        .join(numbered, "conv_id", "left")
        .join(counted, "conv_id", "left")
        .join(edits.select("conv_id", "illegal", "cost", repair.audit(F.col("parts")).alias("audit")), "conv_id", "left")
        .join(repair.digests(repair.repaired(turns, edits)), "conv_id", "left")
    )
    counts = ("gaps", *kinds, "illegal", "cost")
    return found.select(
        "conv_id",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
