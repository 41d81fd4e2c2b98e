"""Building blocks shared by the training-data operators: written tables, running totals, connected components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingsrec.session import ensure_checkpoint_dir, work_dir

#: The characters between words, as a regular-expression class body: blank, tab and the line-break controls.
SPACES = r"\x20\x09-\x0D"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back, which cuts its lineage."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of blank-separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACES}]+")), F.lit(0)).cast("long")


def running_totals(df: DataFrame, group: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add column ``name``: the sum of ``value`` over the rows before this one in its group.

    Rows are range-partitioned by group and order, so a group that holds most rows spreads over many tasks; each
    range sums its own rows and adds the total of the group's earlier ranges.  ``group`` and ``value`` hold no null.
    """
    ranged = written(
        df.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()), "ranges"
    )
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_range", group)
        .agg(F.sum(value).alias("_total"))
        .select("_range", group, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    )
    inside = Window.partitionBy("_range", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(offsets, ["_range", group])
        .withColumn(name, F.col("_offset") + F.col("_inside"))
        .drop("_range", "_offset", "_inside")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component_id) for every node of ``edges`` (a, b): the smallest node that it reaches.

    Alternates large-star and small-star steps until nothing changes.  Each step is a partial minimum and a join, so
    no group of neighbours is ever collected, and every round is checkpointed to the shared folder.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = (
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    state = None
    while state != (state := tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = (
            small.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(small.select("a", "m"))
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component_id")).union(
        edges.select("b", "b").distinct()
    )


def distinct_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """(words, ids, ends) of a batch of texts, a null text counting as empty.

    ``words`` lists the distinct blank-separated words, ``ids`` has the index of every word of all texts in order, and
    text k holds the ids from ends[k] up to ends[k + 1].
    """
    found = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = found.flatten().dictionary_encode()
    words, ids, ends = coded.dictionary.to_pylist(), coded.indices.to_numpy(), found.offsets.to_numpy()
    if "" in words:  # beside leading and trailing blanks
        real = ids != words.index("")
        ids, ends = ids[real], np.concatenate([[0], np.cumsum(real)])[ends]
    return words, ids, ends.astype(np.int64)


def gathered(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all runs [start, start + length), one run after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))
