"""Join documents whose sets of word shingles are similar, and group what hangs together.

Candidates come from prefixes with token combinations.  Shingles have one global order, frequent ones last.  Two sets of
Jaccard similarity t or more differ in few elements, so the start of each set must hold something common.  For rare
shingles, single ones are indexed.  Frequent ones are dealt into classes, and pairs of one class are indexed; in return
prefixes grow by one element for each class.  Two sets that have too few frequent shingles to be similar by these alone
must share a rare one, and are not paired for their frequent ones.  Every candidate is then verified on the whole sets.

Frequent shingles are those that a fixed share of all documents has, so there is a bounded number of them at any size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingsrec.llm.common import connected_components, distinct_words, written

WORDS = 5
#: Least similarity in percent.
PERCENT = 80
#: A shingle is frequent if one document in so many has it, and at least so many documents do.
ONE_IN, LEAST = 2000, 20

#: Document ids that may be sent to every task (about 20 MB there); more are joined by a shuffle.
SENT_IDS = 500_000
#: Sets that are compared with the same one in a task; more are split over tasks.
COMPARED = 1000

MIX = np.uint64(0x9E3779B97F4A7C15)


def slices(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows, so many at a time, which bounds what a task holds."""
    for batch in batches:
        for k in range(0, len(batch), rows):
            yield batch.slice(k, rows)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, so that nearby inputs end far apart."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's shingles, A-Z in lower case.

    A text with fewer words than a shingle has its whole sequence as one; without words the set is empty.
    """
    distinct, ids, ends = distinct_words(pc.ascii_lower(pc.fill_null(texts, "")))
    hashes = b"".join(hashlib.blake2b(w.encode(), digest_size=8).digest() for w in distinct)
    hashes = np.frombuffer(hashes, np.uint64)[ids]
    n = max(0, len(hashes) - words + 1)
    rolled = np.zeros(n, np.uint64)
    for k in range(words):
        rolled = mixed(rolled * MIX + hashes[k : n + k])
    for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
        if end - start >= words:
            yield np.unique(rolled[start : end - words + 1])
        elif end > start:
            short = np.uint64([end - start])
            for h in hashes[start:end]:
                short = mixed(short * MIX + h)
            yield short
        else:
            yield np.zeros(0, np.uint64)


def signatures(own: np.ndarray, frequent: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray, int]:
    """What a set (sorted, distinct) is indexed by: two sets of the given similarity have one in common.

    Returns the signatures, the number of elements that two sets may share if they share this signature and no single
    one, and the length of the prefix if only single shingles are indexed, else 0.

    Of a set of n elements, at most n - ceil(n * t) are missing in a similar one.  A prefix with r rare elements and n_c
    in class c keeps a rare one or two of a class in common whatever is missing, once r + sum(n_c - 1) exceeds that.
    The number of classes grows with the size, in steps of two; where a similar set may be a step smaller, the set is
    indexed for both.  The two sets of a pair thus always meet at the step of the smaller one.
    """
    n = len(own)
    if n < 2:
        return own, np.full(n, n), 0
    missing = n - -(-n * percent // 100)
    common = np.isin(own, frequent, assume_unique=True)
    rare, often = own[~common], own[common]
    if len(rare) > missing:
        return rare[: missing + 1], np.full(missing + 1, n), missing + 1
    found = []
    for step in {n.bit_length(), (-(-n * percent // 100)).bit_length()}:
        classes = (often >> np.uint64(8)) % np.uint64(max(1, 2 ** (step - 1) // 4))
        order = np.argsort(classes, kind="stable")
        grouped = classes[order]
        first = np.ones(len(often), bool)
        first[order[1:]] = grouped[1:] != grouped[:-1]  # a class's first element does not count
        enough = np.searchsorted(np.cumsum(~first), missing + 1 - len(rare)) + 1
        held, kinds = often[:enough], classes[:enough]
        order = np.argsort(kinds, kind="stable")
        held, kinds = held[order], kinds[order]
        for apart in range(1, len(held)):
            same = kinds[apart:] == kinds[:-apart]
            if not same.any():
                break
            found.append(mixed(held[:-apart][same] * MIX + held[apart:][same] + np.uint64(step)))
    pairs = np.unique(np.concatenate([rare[:0], *found]))
    return np.concatenate([rare, pairs]), np.repeat([n, len(often)], [len(rare), len(pairs)]), 0


def similar_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document of ``docs`` (doc_id, text).

    Two documents link when their sets' intersection is at least ``percent`` / 100 of their union.  ``component_id`` is the
    smallest doc_id that links reach.  Documents without words link with nothing.  Equal sets are compared once.  Of
    rows that repeat a doc_id, one is returned: the one with the most shingles.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = list(shingle_sets(batch.column(1), words))
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary())],
                ["doc_id", "n_shingles", "same"],
            )

    sizes = written(texts.mapInArrow(describe, f"doc_id {kind}, n_shingles long, same binary"), "sizes")
    sizes = sizes.groupBy("doc_id").agg(F.max(F.struct("n_shingles", "same")).alias("s")).select("doc_id", "s.*")
    first = sizes.where("n_shingles > 0").groupBy("same").agg(F.min("doc_id").alias("first"))
    copies = written(sizes.join(first, "same").select("doc_id", "first").where("doc_id <> first"), "copies")

    def joined(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
        return df.join(F.broadcast(ids) if ids.count() <= SENT_IDS else ids, "doc_id", how)

    distinct = joined(texts, copies.select("doc_id"), "left_anti")
    if copies.count() > SENT_IDS:  # so that the texts are shuffled once, not for every pass over them
        distinct = written(distinct, "distinct")

    # A shingle that one document in ONE_IN has is as frequent in some task's share of the documents.
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2000):
            each = np.concatenate([s for part in slices([batch]) for s in shingle_sets(part.column(1), words)])
            found, n = np.unique(each, return_counts=True)
            often = n * ONE_IN >= len(batch)
            often &= n > 1
            yield pa.RecordBatch.from_arrays([found[often].view(np.int64), n[often]], ["shingle", "n"])

    least = max(LEAST, sizes.count() // ONE_IN)
    often = distinct.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    often = often.where(F.col("n") >= least).select("shingle").toArrow().column(0).to_numpy()
    frequent = spark.sparkContext.broadcast(np.sort(often.view(np.uint64)))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = list(shingle_sets(batch.column(1), words))
            for k in range(0, len(batch), 1000):
                found, most, prefix = zip(*(signatures(s, frequent.value, percent) for s in sets[k : k + 1000]))
                n = [len(x) for x in found]
                at = np.repeat(np.arange(k, k + len(found)), n)
                size, prefix = (np.repeat(np.array(x, np.int32), n) for x in ([len(s) for s in sets[k : k + 1000]], prefix))
                yield pa.RecordBatch.from_arrays(
                    [
                        np.concatenate(found).view(np.int64),
                        batch.column(0).take(pa.array(at)),
                        size,
                        np.concatenate(most).astype(np.int32),
                        prefix,
                    ],
                    ["signature", "doc_id", "n", "most", "prefix"],
                )

    def needed(n: Column, m: Column) -> Column:
        """The least intersection of similar sets with n and m elements."""
        return F.ceil(percent * (n + m) / (100 + percent))

    # A document leaves a signature if even the smallest set there needs more in common than the signature stands for.
    same = Window.partitionBy("signature")
    met = written(
        distinct.mapInArrow(index, f"signature long, doc_id {kind}, n int, most int, prefix int")
        .withColumn("members", F.count("*").over(same))
        .withColumn("smallest", F.min("n").over(same))
        .where((F.col("members") > 1) & (needed(F.col("n"), F.col("smallest")) <= F.col("most")))
        .drop("members", "smallest", "most"),
        "met",
    )

    def likely(meetings: DataFrame) -> DataFrame:
        """(a, b, times) of the pairs that meet as often as similar sets must; a row for each meeting of a and b.

        An intersection of ``both`` elements leaves out n - both of a set, so all others of its prefix are shared, and
        the prefix that ends first is shared in full view of the other.
        """
        least = F.least(F.col("a.prefix") - F.col("a.n"), F.col("b.prefix") - F.col("b.n")) + needed(F.col("a.n"), F.col("b.n"))
        return (
            meetings.where(100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n"))
            .groupBy("a", "b")
            .agg(F.count("*").alias("times"))
            .where(F.col("times") >= least)
            .select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"), "times")
        )

    def sets(rows: DataFrame) -> DataFrame:
        """(doc_id, with, shingles) for rows of (doc_id, text, with)."""

        def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                held = [s.view(np.int64) for s in shingle_sets(batch.column(1), words)]
                for k in range(0, len(batch), 1000):
                    part = batch.slice(k, 1000)
                    found = pa.array(held[k : k + 1000], pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), found], ["doc_id", "with", "shingles"])

        other = rows.schema["with"].dataType.simpleString()
        return rows.select("doc_id", "text", "with").mapInArrow(describe, f"doc_id {kind}, with {other}, shingles array<long>")

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose sets are similar.  The set of b travels to that of a, and no set is written."""
        pairs = written(pairs, "pairs")
        firsts = pairs.groupBy("a").agg(F.ceil(F.count("*") / COMPARED).cast("int").alias("with"))
        seconds = pairs.join(firsts, "a").select(
            F.col("b").alias("doc_id"), F.struct("a", F.pmod(F.xxhash64("b"), F.col("with")).cast("int").alias("slice")).alias("with")
        )
        a = sets(joined(distinct, firsts.withColumnRenamed("a", "doc_id"), "inner")).select(
            F.col("doc_id").alias("a"), F.explode(F.sequence(F.lit(0), F.col("with") - 1)).alias("slice"), F.col("shingles").alias("s")
        )
        b = sets(joined(distinct, seconds, "inner")).select("with.*", F.col("doc_id").alias("b"), F.col("shingles").alias("t"))
        both = F.size(F.array_intersect("s", "t"))
        found = b.join(a, ["a", "slice"]).where(100 * both >= percent * (F.size("s") + F.size("t") - both))
        return written(found.select("a", "b"), "links")

    # First every document with one that it meets often: large groups of near copies join at once.
    row = F.struct("doc_id", "n", "prefix")
    star = met.select(F.min(row).over(Window.partitionBy("signature")).alias("a"), row.alias("b")).where("a.doc_id <> b.doc_id")
    star = verified(likely(star).groupBy("b").agg(F.max_by("a", F.struct("times", -F.col("a"))).alias("a")))
    # Then all that meet and are still apart: where several components meet, each member of the smaller ones with all.
    group = connected_components(star).withColumnRenamed("node", "doc_id")
    met = met.join(group, "doc_id", "left").select("signature", row.alias("b"), F.coalesce("component_id", "doc_id").alias("group"))
    counted = met.groupBy("signature", "group").agg(F.count("*").alias("members"))
    largest = counted.groupBy("signature").agg(
        F.max(F.struct("members", "group"))["group"].alias("largest"), F.count("*").alias("groups")
    )
    apart = written(met.join(largest.where("groups > 1"), "signature").drop("groups"), "apart")
    one = apart.where("group <> largest").select("signature", F.col("b").alias("x"), F.col("group").alias("own"))
    rest = (
        one.join(apart, "signature")
        .where("group <> own and (group = largest or x.doc_id < b.doc_id)")
        .select(F.least("x", "b").alias("a"), F.greatest("x", "b").alias("b"))
    )
    rest = verified(likely(rest).select("a", "b"))
    links = star.select("a", "b").union(rest).union(copies.select("first", "doc_id"))
    components = connected_components(links.toDF("a", "b")).withColumnRenamed("node", "doc_id")
    return sizes.join(components, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
