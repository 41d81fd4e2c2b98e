"""Reproducible sampling and train/test splitting.

Both are plain filters on ``unit_hash`` of a key column, so every record
sharing a key (exact copies, edited versions) is kept or dropped together and
the result never depends on partitioning or row order.  Being ordinary
filters they also pipeline inside one whole-stage-codegen span with the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsrec.functions.columns import unit_hash

SAMPLE_TAG = "sample"
SPLIT_TAG = "split"


def sample_by_key(
    df: DataFrame, fraction: float = 0.5, seed: int = 42, key: str | Sequence[str] = "review_id", tag: str = SAMPLE_TAG
) -> DataFrame:
    """Keep rows whose ``unit_hash(tag, key, seed)`` is below ``fraction``."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.where(unit_hash(tag, key, seed) < F.lit(fraction))


def label_split(
    df: DataFrame,
    train_fraction: float = 0.8,
    seed: int = 42,
    key: str | Sequence[str] = "review_id",
    tag: str = SPLIT_TAG,
    column: str = "subset",
) -> DataFrame:
    """Add ``subset`` = 'train' when ``unit_hash`` is below ``train_fraction``, else 'test'."""
    if not 0.0 <= train_fraction <= 1.0:
        raise ValueError("train_fraction must lie in [0, 1]")
    h = unit_hash(tag, key, seed)
    return df.withColumn(column, F.when(h < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test")))


def split_by_key(
    df: DataFrame,
    train_fraction: float = 0.8,
    seed: int = 42,
    key: str | Sequence[str] = "review_id",
    tag: str = SPLIT_TAG,
) -> tuple[DataFrame, DataFrame]:
    """Return disjoint (train, test) sets that together hold every row."""
    h = unit_hash(tag, key, seed)
    return df.where(h < F.lit(train_fraction)), df.where(h >= F.lit(train_fraction))
