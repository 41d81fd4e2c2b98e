"""Dense integer indices for string ids.

``build_dictionary`` maps every distinct id to 0..n-1, most frequent first,
ties by id in code-point (byte) order.  It never gathers ids on the driver
and never sorts in one task: the per-id counts are range-partitioned by
(count desc, id), each range is numbered locally, and the row count of each
partition (one number per partition) turns local numbers into global ones.
The numbered ranges are written once as a table (in the shared checkpoint
folder unless a path is given), because range boundaries are sampled and
would differ on a recomputation.

Joins against a dictionary are skew-safe in one pass.  A dictionary of
checked small size is broadcast whole.  Beyond that, frequent ids are split:
as indices go by falling frequency, the id with index ``i`` holds at most
``1 / (i + 1)`` of the rows, so its rows are spread over ``slices / (i + 1)``
slices by a hash of the row, and its dictionary entry is repeated once per
slice.  The shuffle join on (id, slice) then puts about ``1 / slices`` of all
rows into one task, whatever share one id holds.  ``slices`` is the session's
number of shuffle partitions, and the ids with more than one slice (fewer
than ``slices``, a table of proven size) are recognised by a broadcast join.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingsrec.session import work_dir

# A lookup table with at most this many rows and bytes is broadcast whole: a
# broadcast join is immune to key skew.
BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 128 << 20


def _width(field: T.StructField) -> Column:
    """Approximate bytes that a value of ``field`` takes."""
    if isinstance(field.dataType, T.StringType):
        return F.coalesce(F.octet_length(field.name), F.lit(0)) + 8
    if isinstance(field.dataType, T.ArrayType):
        return F.coalesce(F.size(field.name), F.lit(0)) * 8 + 8
    return F.lit(8)


def fits_broadcast(table: DataFrame, limit: int = BROADCAST_ROWS, limit_bytes: int = BROADCAST_BYTES) -> bool:
    """True when ``table`` has at most ``limit`` rows and takes at most ``limit_bytes``."""
    width = sum((_width(f) for f in table.schema.fields), F.lit(0))
    rows, size = table.agg(F.count(F.lit(1)), F.sum(width.cast("bigint"))).first()
    return rows <= limit and (size or 0) <= limit_bytes


def global_position(
    df: DataFrame,
    order: Sequence[Column],
    column: str,
    start: int = 0,
    partitions: int | None = None,
    path: str | None = None,
) -> DataFrame:
    """Add ``column``: each row's position in the total ``order``, from ``start``.

    ``order`` must be a total order (end it with a unique column).  The
    locally numbered ranges are written once as a table (to ``path``, or to
    a fresh folder below the shared checkpoint folder), so the numbering
    stays fixed for all later uses and the table carries size statistics.
    Only one count per partition reaches the driver.
    """
    spark = df.sparkSession
    target = path or work_dir(spark, "positions")
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    # The id's upper bits are the partition; what is left is the row's place in it.
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    tagged = ranged.sortWithinPartitions(*order).select("*", F.spark_partition_id().alias("_part"), place.alias("_place"))
    tagged.write.mode("overwrite").option("compression", "zstd").parquet(target)
    tagged = spark.read.schema(tagged.schema).parquet(target)
    sizes = sorted(tuple(r) for r in tagged.groupBy("_part").count().collect())
    firsts = accumulate((n for _, n in sizes), initial=start)
    offsets = spark.createDataFrame([(part, first) for (part, _), first in zip(sizes, firsts)], "_part int, _first bigint")
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(column, F.col("_first") + F.col("_place"))
    return numbered.select(*df.columns, column)


def build_dictionary(
    df: DataFrame,
    key: str,
    index_col: str,
    count_col: str = "n_reviews",
    partitions: int | None = None,
    path: str | None = None,
) -> DataFrame:
    """One row per distinct non-null ``key``: (key, index INT, count BIGINT).

    The index is the 0-based position by count descending, then key
    ascending by code point.  Counts are aggregated map-side first, so a key
    holding a large share of the rows costs one partial count per task.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    numbered = global_position(
        counts, [F.col(count_col).desc(), F.col(key).asc()], index_col, start=0, partitions=partitions, path=path
    )
    return numbered.select(key, F.col(index_col).cast("int").alias(index_col), F.col(count_col).cast("bigint"))


def build_dictionaries(
    df: DataFrame, keys: Sequence[tuple[str, str]], count_col: str = "n_reviews", partitions: int | None = None
) -> list[DataFrame]:
    """``build_dictionary`` for several key columns with one numbering pass.

    The per-key counts of all columns are stacked with a side label and
    numbered together in the order (side, count desc, key); each side's
    indices then start at its first position.  This costs one range sort and
    one written table instead of one per column.
    """
    stacked = None
    for side, (key, _) in enumerate(keys):
        counts = (
            df.where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("_key"))
            .agg(F.count(F.lit(1)).alias(count_col))
            .withColumn("_side", F.lit(side))
        )
        stacked = counts if stacked is None else stacked.unionByName(counts)
    order = [F.col("_side").asc(), F.col(count_col).desc(), F.col("_key").asc()]
    numbered = global_position(stacked, order, "_pos", start=0, partitions=partitions)
    starts = {r["_side"]: r["s"] for r in numbered.groupBy("_side").agg(F.min("_pos").alias("s")).collect()}
    out = []
    for side, (key, index_col) in enumerate(keys):
        mine = numbered.where(F.col("_side") == side)
        index = (F.col("_pos") - F.lit(int(starts.get(side, 0)))).cast("int")
        out.append(mine.select(F.col("_key").alias(key), index.alias(index_col), F.col(count_col).cast("bigint")))
    return out


def _slice_count(index: Column, slices: int) -> Column:
    """Slices of the id with a frequency-ordered ``index``; a null index may hold any share of the rows."""
    return F.coalesce(F.ceil(F.lit(slices) / (index + 1)), F.lit(slices)).cast("int")


def _sliced_join(rows: DataFrame, count: Column, table: DataFrame, key: str, index_col: str, how: str, slices: int) -> DataFrame:
    """Join on ``key``, with each row in one of its ``count`` slices and the table's entries in all of theirs."""
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), count).cast("int"))
    entries = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), _slice_count(F.col(index_col), slices) - 1)))
    return salted.join(entries, [key, "_salt"], how)


def _checked_slices(rows: DataFrame, how: str, slices: int | None) -> int:
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    return slices or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def lookup_index(
    rows: DataFrame,
    dictionary: DataFrame,
    key: str,
    index_col: str,
    how: str = "inner",
    slices: int | None = None,
    broadcast_limit: int = BROADCAST_ROWS,
) -> DataFrame:
    """Join ``rows`` to a frequency-ordered ``dictionary`` on ``key``, adding ``index_col``.

    ``how`` is 'inner' (rows without an index are dropped) or 'left' (they
    get null).  A dictionary of at most ``broadcast_limit`` rows is broadcast
    whole; a larger one takes the sliced shuffle join, one scan of ``rows``.
    """
    slices = _checked_slices(rows, how, slices)
    entries = dictionary.select(key, index_col)
    if broadcast_limit and fits_broadcast(entries, broadcast_limit):
        return rows.join(F.broadcast(entries), key, how).select(*rows.columns, index_col)
    split = entries.where(F.col(index_col) < slices - 1).select(key, _slice_count(F.col(index_col), slices).alias("_slices"))
    tagged = rows.join(F.broadcast(split), key, "left")
    count = F.when(F.col(key).isNull(), slices).otherwise(F.coalesce("_slices", F.lit(1)))
    return _sliced_join(tagged, count, entries, key, index_col, how, slices).select(*rows.columns, index_col)


def lookup_by_index(
    rows: DataFrame,
    table: DataFrame,
    index_col: str,
    how: str = "inner",
    slices: int | None = None,
    broadcast_limit: int = BROADCAST_ROWS,
) -> DataFrame:
    """Join ``rows`` to ``table`` on an integer ``index_col`` from a frequency-ordered dictionary.

    A table of at most ``broadcast_limit`` rows is broadcast whole.
    Otherwise the index itself tells how many slices its rows need.
    """
    slices = _checked_slices(rows, how, slices)
    other = [c for c in table.columns if c != index_col]
    if broadcast_limit and fits_broadcast(table, broadcast_limit):
        return rows.join(F.broadcast(table), index_col, how).select(*rows.columns, *other)
    count = _slice_count(F.col(index_col), slices)
    return _sliced_join(rows, count, table, index_col, index_col, how, slices).select(*rows.columns, *other)


def encode_ratings(sampled: DataFrame, user_dict: DataFrame, business_dict: DataFrame) -> DataFrame:
    """Attach user_no and business_no to every sampled row (exact id match)."""
    with_user = lookup_index(sampled, user_dict, "user_id", "user_no", "inner")
    with_both = lookup_index(with_user, business_dict, "business_id", "business_no", "inner")
    return with_both.select("review_id", "user_id", "business_id", "user_no", "business_no", "stars")


def apply_dictionaries(valid: DataFrame, user_dict: DataFrame, business_dict: DataFrame) -> DataFrame:
    """Encode any valid records with kept dictionaries; unknown ids get a null index."""
    with_user = lookup_index(valid, user_dict, "user_id", "user_no", "left")
    with_both = lookup_index(with_user, business_dict, "business_id", "business_no", "left")
    return with_both.select("review_id", "user_no", "business_no", "stars")


def distinct_indices(encoded: DataFrame, index_col: str = "user_no") -> DataFrame:
    """The distinct values of an index column."""
    return encoded.select(index_col).distinct()
