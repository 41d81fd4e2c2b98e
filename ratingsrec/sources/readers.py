"""Batch readers for reviews, users and businesses.

Parquet and JSON Lines are accepted.  The format follows the path's suffix
unless given; a folder without a suffix is read as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ratingsrec.sources.schemas import (
    BUSINESS_NAME_SCHEMA,
    BUSINESS_SCHEMA,
    RATING_SCHEMA,
    REVIEW_SCHEMA,
    USER_NAME_SCHEMA,
    USER_SCHEMA,
)

_JSON_SUFFIXES = (".json", ".jsonl", ".ndjson", ".json.gz", ".jsonl.gz")


def table_format(path: str, fmt: str | None = None) -> str:
    """Return the reader format for ``path``: ``json`` or ``parquet``."""
    if fmt:
        return fmt
    return "json" if path.lower().endswith(_JSON_SUFFIXES) else "parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str | None = None) -> DataFrame:
    """Read ``path`` with a declared schema; other stored fields are ignored."""
    return spark.read.schema(schema).format(table_format(path, fmt)).load(path)


def read_reviews(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """All ten review columns of every stored record."""
    return read_table(spark, path, REVIEW_SCHEMA, fmt)


def scan_reviews(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The rating view (review_id, user_id, business_id, stars) of every stored record."""
    return read_table(spark, path, RATING_SCHEMA, fmt)


def project_ratings(reviews: DataFrame) -> DataFrame:
    """Keep only the rating triple, nulls and blanks unchanged."""
    return reviews.select("user_id", "business_id", "stars")


def read_users(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The full user dimension."""
    return read_table(spark, path, USER_SCHEMA, fmt)


def scan_users(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """User ids and display names, exactly as stored."""
    return read_table(spark, path, USER_NAME_SCHEMA, fmt)


def read_businesses(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The full business dimension."""
    return read_table(spark, path, BUSINESS_SCHEMA, fmt)


def scan_businesses(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Business ids and listing names, exactly as stored."""
    return read_table(spark, path, BUSINESS_NAME_SCHEMA, fmt)
