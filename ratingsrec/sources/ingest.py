"""Validation and loading of raw records into clean tables.

A review record is valid when user_id, business_id and stars are present;
empty or blank ids count as present, because ids are compared byte for byte
and never trimmed.  Invalid records are quarantined with the first missing
field as the reason.  Dimension rows need a key, and the key must be unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsrec.sources.readers import read_businesses, read_reviews, read_users
from ratingsrec.sources.writers import write_and_read, write_table

# Fields a review needs, in the order the quarantine reason reports them.
REQUIRED_REVIEW_FIELDS = ("user_id", "business_id", "stars")


class InvalidRecordsError(ValueError):
    """Raised in ``fail`` mode when the input holds invalid records."""


class DuplicateKeyError(ValueError):
    """Raised when a dimension key occurs more than once."""


def review_is_valid() -> Column:
    """True for records that carry both ids and a rating."""
    cond = None
    for name in REQUIRED_REVIEW_FIELDS:
        c = F.col(name).isNotNull()
        cond = c if cond is None else cond & c
    return cond


def quarantine_reason() -> Column:
    """Name of the first missing required field, or null for a valid record."""
    reason = F.lit(None).cast("string")
    for name in reversed(REQUIRED_REVIEW_FIELDS):
        reason = F.when(F.col(name).isNull(), F.lit(name)).otherwise(reason)
    return reason


def valid_reviews(reviews: DataFrame) -> DataFrame:
    """The valid records, all columns unchanged; copies and versions stay."""
    return reviews.where(review_is_valid())


def quarantined_reviews(reviews: DataFrame) -> DataFrame:
    """The invalid records with all their columns plus ``reason``."""
    return reviews.withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull())


def _check_policy(policy: str) -> None:
    if policy not in ("drop", "fail"):
        raise ValueError(f"policy must be 'drop' or 'fail', not {policy!r}")


def split_valid(reviews: DataFrame, policy: str = "drop") -> tuple[DataFrame, DataFrame]:
    """Return (valid, quarantined) for ``reviews``.

    With ``policy='fail'`` an invalid record raises ``InvalidRecordsError``
    stating how many there are; this check reads the three required columns
    once.
    """
    _check_policy(policy)
    quarantined = quarantined_reviews(reviews)
    if policy == "fail":
        bad = reviews.where(~review_is_valid()).count()
        if bad:
            raise InvalidRecordsError(f"{bad} review records lack user_id, business_id or stars")
    return valid_reviews(reviews), quarantined


def ingest_review_frame(
    spark: SparkSession, reviews: DataFrame, clean_path: str, quarantine_path: str, policy: str = "drop"
) -> DataFrame:
    """Validate ``reviews``, write clean and quarantine tables, return the clean one."""
    valid, quarantined = split_valid(reviews, policy)
    write_table(quarantined, quarantine_path)
    return write_and_read(spark, valid, clean_path)


def ingest_reviews(
    spark: SparkSession,
    source: str,
    clean_path: str,
    quarantine_path: str,
    policy: str = "drop",
    fmt: str | None = None,
) -> DataFrame:
    """Read raw reviews with the declared schema and load the clean table.

    Both outputs are replaced on a rerun.  In ``fail`` mode nothing is
    written when an invalid record exists.
    """
    return ingest_review_frame(spark, read_reviews(spark, source, fmt), clean_path, quarantine_path, policy)


def check_unique_key(df: DataFrame, key: str, table: str) -> None:
    """Fail when a non-null ``key`` value occurs more than once."""
    dupes = df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1).count()
    if dupes:
        raise DuplicateKeyError(f"{dupes} {key} values occur more than once in {table}")


def ingest_dimension(
    spark: SparkSession, rows: DataFrame, key: str, table: str, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Check key uniqueness, quarantine rows without a key, write and return the clean table."""
    check_unique_key(rows, key, table)
    write_table(rows.where(F.col(key).isNull()), quarantine_path)
    return write_and_read(spark, rows.where(F.col(key).isNotNull()), clean_path)


def ingest_users(
    spark: SparkSession, source: str, clean_path: str, quarantine_path: str, fmt: str | None = None
) -> DataFrame:
    """Load the user dimension (all nine columns) into a clean table."""
    return ingest_dimension(spark, read_users(spark, source, fmt), "user_id", "users", clean_path, quarantine_path)


def ingest_businesses(
    spark: SparkSession, source: str, clean_path: str, quarantine_path: str, fmt: str | None = None
) -> DataFrame:
    """Load the business dimension (all thirteen columns) into a clean table."""
    rows = read_businesses(spark, source, fmt)
    return ingest_dimension(spark, rows, "business_id", "businesses", clean_path, quarantine_path)
