"""The shared front half of every job: validate, sample, index, encode, split.

The sample, the two dictionaries and the encoded rows are each written once,
on first use, so every later stage sees the same indices and reads small
tables instead of the raw reviews.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ratingsrec.operators.encoding import build_dictionaries, encode_ratings
from ratingsrec.operators.sampling import label_split, sample_by_key, split_by_key
from ratingsrec.plans.layout import table_path
from ratingsrec.session import work_dir
from ratingsrec.sources.ingest import valid_reviews
from ratingsrec.sources.readers import read_reviews, scan_businesses, scan_users
from ratingsrec.sources.writers import write_and_read

SAMPLE_FRACTION = 0.5
SEED = 42
JOB_SPLIT = 0.8
TUNED_JOB_SPLIT = 0.7


def valid_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid review records of ``data_dir``."""
    return valid_reviews(read_reviews(spark, table_path(data_dir, "reviews")))


def sampled_from(valid: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SEED) -> DataFrame:
    """The reproducible half sample, as rating rows."""
    return sample_by_key(valid, fraction, seed).select("review_id", "user_id", "business_id", "stars")


class Prepared:
    """The sample of ``valid`` records, both dictionaries and the encoded rows.

    Each table is written when it is first asked for, under ``out_dir``
    (default: a fresh folder below the shared checkpoint folder), and read
    back.  The raw reviews are scanned once, for four columns, and a caller
    pays only for the tables it uses.
    """

    def __init__(self, valid: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SEED, out_dir: str | None = None):
        self.valid, self._fraction, self._seed = valid, fraction, seed
        self._base = out_dir or work_dir(valid.sparkSession, "prepared")

    def _written(self, table: DataFrame, name: str) -> DataFrame:
        return write_and_read(self.valid.sparkSession, table, f"{self._base}/{name}")

    @cached_property
    def sampled(self) -> DataFrame:
        """The sampled rating rows."""
        return self._written(sampled_from(self.valid, self._fraction, self._seed), "sampled")

    @cached_property
    def _dictionaries(self) -> list[DataFrame]:
        return build_dictionaries(self.sampled, [("user_id", "user_no"), ("business_id", "business_no")])

    @cached_property
    def user_dict(self) -> DataFrame:
        """(user_id, user_no, n_reviews)."""
        return self._written(self._dictionaries[0], "user_dictionary")

    @cached_property
    def business_dict(self) -> DataFrame:
        """(business_id, business_no, n_reviews)."""
        return self._written(self._dictionaries[1], "business_dictionary")

    @cached_property
    def encoded(self) -> DataFrame:
        """The sampled rows with both indices."""
        return self._written(encode_ratings(self.sampled, self.user_dict, self.business_dict), "encoded")

    def split(self, train_fraction: float = JOB_SPLIT, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
        """(train, test) of the encoded rows."""
        return split_by_key(self.encoded, train_fraction, seed)

    def labelled(self, train_fraction: float = JOB_SPLIT, seed: int = SEED) -> DataFrame:
        """Encoded rows with their ``subset`` label."""
        return label_split(self.encoded, train_fraction, seed)


def prepare(spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION, seed: int = SEED) -> Prepared:
    """The front half over the reviews of ``data_dir``."""
    return Prepared(valid_from(spark, data_dir), fraction, seed)


def dimensions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(users, businesses) id-and-name tables of ``data_dir``."""
    return scan_users(spark, table_path(data_dir, "users")), scan_businesses(spark, table_path(data_dir, "businesses"))
