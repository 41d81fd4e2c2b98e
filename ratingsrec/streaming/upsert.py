"""Keeping the current-reviews table, users' relevant sets and their factor vectors up to date from a stream.

Every micro-batch is merged into the current-reviews table as its next
version (see ``ratingsrec.sources.upsert``): a record replaces the current
row of its review_id only when its ``ingested_at`` is greater, so late
records are handled.  The version is noted under the stream's id and the
batch's number before it is written, so a replayed batch rewrites its own
version.  A batch that stopped before its version was committed takes a new
one, because others may have written since.

Relevant sets and factor vectors come from per-(user_id, business_id) state:
the number of current reviews of that pair with stars above a threshold, if
there is one, and the sum of their stars.  A batch
changes only the reviews it touches, so the state moves by the difference
between those reviews' rows before and after the merge.  The state is
versioned like the table: a version holds these differences, readers add them
up, and a user's set is the businesses whose count is positive.  Because the state is keyed by pair, a user with a huge history is
spread over many tasks.

A user's vector solves the normal equations of their current ratings against
fixed business vectors.  These equations are sums over the user's pairs, and
counts and whole stars add up exactly, so no edit leaves a rounding error
behind and the order of arrival does not matter.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ratingsrec.operators.encoding import lookup_index
from ratingsrec.operators.metrics import RELEVANCE_THRESHOLD
from ratingsrec.operators.training import solve_side
from ratingsrec.sources.schemas import REVIEW_SCHEMA
from ratingsrec.sources.upsert import (
    committed_versions,
    filesystem,
    latest_per_key,
    next_version,
    read_parts,
    upsert_into,
    version_path,
    write_version,
)

PAIR_STATE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("stars", T.DoubleType()),
    ]
)


#: What decides on a review's current row, and what that row adds to the state.
PAIR_FIELDS = ("ingested_at", "user_id", "business_id", "stars")


def _pair_parts(records: DataFrame, threshold: float | None) -> DataFrame:
    """What the latest of ``records`` of every review add to the state."""
    rows = latest_per_key(records.select("review_id", *PAIR_FIELDS))
    counted = rows if threshold is None else rows.where(F.col("stars") > F.lit(threshold))
    return counted.select("user_id", "business_id", F.lit(1).cast("bigint").alias("n"), "stars")


def _pair_sums(parts: DataFrame) -> DataFrame:
    sums = parts.groupBy("user_id", "business_id").agg(F.sum("n").alias("n"), F.sum("stars").alias("stars"))
    return sums.where((F.col("n") != 0) | (F.col("stars") != 0))


def _changed_parts(before: DataFrame, brought: DataFrame, threshold: float | None) -> DataFrame:
    """What the state gains and loses by the records ``brought`` to a table that held ``before``."""
    old, new = (rows.select("review_id", F.struct(*PAIR_FIELDS).alias("row")) for rows in (before, brought))
    both = old.withColumn("new", F.lit(False)).unionByName(new.withColumn("new", F.lit(True)))
    reviews = both.groupBy("review_id").agg(F.max(F.when(~F.col("new"), F.col("row"))).alias("was"), F.max("row").alias("now"), F.max("new").alias("new"))
    moved = reviews.where(F.col("new") & ~F.col("now").eqNullSafe(F.col("was")))
    signed = lambda sign, row: F.struct(F.lit(sign).cast("bigint").alias("n"), F.col(row).alias("row"))
    parts = moved.select(F.inline(F.array(signed(1, "now"), signed(-1, "was")))).select("n", "row.*").where("stars is not null")
    counted = parts if threshold is None else parts.where(F.col("stars") > F.lit(threshold))
    return counted.select("user_id", "business_id", "n", (F.col("n") * F.col("stars")).alias("stars"))


def update_pair_state(
    spark: SparkSession, state: str, table: str, version: int, threshold: float | None = RELEVANCE_THRESHOLD
) -> None:
    """Write version ``version`` of the pair counts after the merge that wrote the same version of ``table``."""
    before_version, before = read_parts(spark, table, below=version)
    known, previous = read_parts(spark, state, below=version, schema=PAIR_STATE_SCHEMA)
    if previous is None or known != before_version:
        # The table moved on without the state: count the whole table anew.
        _, after = read_parts(spark, table, below=version + 1)
        write_version(_pair_sums(_pair_parts(after, threshold)), state, version, _pair_sums, whole=True)
        return
    brought = spark.read.schema(REVIEW_SCHEMA).parquet(version_path(table, version))
    write_version(_pair_sums(_changed_parts(before, brought, threshold)), state, version, _pair_sums)


def read_pair_state(spark: SparkSession, state: str) -> DataFrame:
    """(user_id, business_id, n, stars) of all pairs with current reviews that count, from the latest version."""
    _, parts = read_parts(spark, state, schema=PAIR_STATE_SCHEMA)
    if parts is None:
        return spark.createDataFrame([], PAIR_STATE_SCHEMA)
    return _pair_sums(parts).where(F.col("n") > 0)


def relevant_sets_from_state(pairs: DataFrame) -> DataFrame:
    """(user_id, relevant): businesses with a positive count, ascending by code point."""
    return pairs.groupBy("user_id").agg(F.sort_array(F.collect_list("business_id")).alias("relevant"))


def batch_version(spark: SparkSession, table: str, checkpoint: str, batch_id: int) -> int:
    """The table version that a stream's batch writes: the one it has committed before, or else the next free one.

    The stream's id is the one Spark keeps in the checkpoint.  The number is
    noted under it in the table's folder before it is returned.
    """
    stream = json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]
    fs, notes = filesystem(spark, f"{table.rstrip('/')}/_streams/{stream}")
    names = [s.getPath().getName() for s in fs.listStatus(notes)] if fs.exists(notes) else []
    noted = [int(name.split("=")[1]) for name in names if name.startswith(f"{batch_id}=")]
    done = set(noted) & set(committed_versions(spark, table))
    if done:
        return max(done)
    version = next_version(spark, table)
    fs.create(spark._jvm.org.apache.hadoop.fs.Path(notes, f"{batch_id}={version}")).close()
    return version


def start_upsert(
    records: DataFrame,
    table: str,
    quarantine: str,
    checkpoint: str,
    pair_state: str | None = None,
    threshold: float | None = RELEVANCE_THRESHOLD,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the query that merges each micro-batch into ``table`` (and the pair state).

    Without a ``threshold`` the pair state covers all current reviews, as factor vectors need.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = batch_version(spark, table, checkpoint, batch_id)
        upsert_into(spark, table, batch, quarantine, version=version)
        if pair_state is not None:
            update_pair_state(spark, pair_state, table, version, threshold)

    writer = records.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_relevant_sets(spark: SparkSession, pair_state: str) -> DataFrame:
    """The users' current relevant sets from the latest pair-count version."""
    return relevant_sets_from_state(read_pair_state(spark, pair_state))


def read_user_factors(
    spark: SparkSession, pair_state: str, business_dict: DataFrame, business_factors: DataFrame, reg_param: float = 0.01
) -> DataFrame:
    """(user_id, n_reviews, features): every user's vector by their current reviews of businesses that have one.

    ``pair_state`` is kept without a threshold, ``business_dict`` translates business ids, and ``business_factors``
    holds (id, features).  A business's share of the pairs falls with its index, so the lookups can split it.
    """
    pairs = read_pair_state(spark, pair_state)
    numbered = lookup_index(pairs, business_dict.select("business_id", "business_no"), "business_id", "business_no")
    solved = solve_side(numbered, business_factors, "business_no", "user_id", "stars", reg_param, count_col="n")
    return solved.select(F.col("id").alias("user_id"), F.col("n").alias("n_reviews"), "features")
