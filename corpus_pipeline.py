"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with the same columns; the last returns the
packed sequences: their token ids and which pieces of documents they hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsrec.llm import languages, mixing, packing, repeats, shingles
from ratingsrec.llm.common import written

#: Bytes of documents that a task hands to Python at a time.  Documents differ much in length, so a number of rows bounds nothing.
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Set the session's size of Arrow batches; what a task held at its peak stays with the executor for later stages."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language can be identified: those without a letter."""
    bound_batches(spark)
    profiles = languages.learn_profiles(docs)
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    held = docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *rest).alias("rest"))
    found = languages.predict_languages(held, profiles, keep=("doc_id", "text", "rest")).where(F.col("lang_pred") != languages.UNKNOWN)
    return found.select(*(c if c in ("doc_id", "text") else F.col("rest")[c].alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of similar ones."""
    bound_batches(spark)
    first = shingles.similar_documents(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns)


def remove_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document, or the same one, already has."""
    bound_batches(spark)
    return counted(repeats.cleaned(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and trim sources to their target weights, in training order."""
    return counted(mixing.mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(sequence_id, ids, pieces): tokenize the documents and fill sequences with pieces of documents near each other.

    The documents come in training order, in which the sources alternate; packing within short ranges of it keeps that.
    A document that is sent twice has two rows here, so every row gets a number, ``copy``, that keeps their pieces apart.
    """
    bound_batches(spark)
    copies = docs.select(F.struct("doc_id", F.monotonically_increasing_id().alias("copy")).alias("doc_id"), "text")
    packed = packing.filled_sequences(copies)
    flat = lambda p: F.struct(p["doc_id"]["doc_id"].alias("doc_id"), p["doc_id"]["copy"].alias("copy"), *(
        p[c].alias(c) for c in ("piece", "start", "length", "offset")
    ))
    return packed.withColumn("pieces", F.transform("pieces", flat))


def counted(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars``, if there is one, up to date with the text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("identify language", identify_language),
    ("drop near duplicates", drop_near_duplicates),
    ("remove repeats", remove_repeats),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each but the last is written before the next reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
