"""Table output.

Results are written as Parquet.  Writing to a folder replaces what an
earlier run left there, so a rerun after a stop never appends to partial
output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingsrec.session import work_dir


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path`` as Parquet, replacing earlier content."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and return the table as read back (which also cuts lineage)."""
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and return it as read back.

    Used for intermediates that several later branches read, so the work
    that produced them runs once and the lineage is cut.
    """
    spark = df.sparkSession
    return write_and_read(spark, df, work_dir(spark, name))
