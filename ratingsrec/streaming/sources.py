"""Streaming source of review records.

Records land as files in a folder; the stream reads them with the declared
review schema (never inferred) in arrival order.  A micro-batch takes what
has landed, up to a number of bytes, however many files that is: a batch costs
time of its own and a look at the kept state, so many small ones would cost far
more than their records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingsrec.sources.readers import table_format
from ratingsrec.sources.schemas import REVIEW_SCHEMA

#: Bytes of files that a micro-batch takes at most; a larger file makes a batch of its own.
BATCH_BYTES = 64 << 30


def review_stream(
    spark: SparkSession, landing: str, fmt: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming DataFrame of the review records landing in ``landing``.

    ``max_files_per_trigger`` bounds micro-batches by files instead of by ``BATCH_BYTES``.
    """
    reader = spark.readStream.schema(REVIEW_SCHEMA).format(table_format(landing, fmt))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.load(landing)


def batch_folder(root: str, batch_id: int) -> str:
    """Folder of one micro-batch's output below ``root``."""
    return f"{root.rstrip('/')}/batch_id={batch_id}"
