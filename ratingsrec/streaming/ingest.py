"""Continuous ingestion of review records.

Arriving records are de-duplicated on their identity (review_id,
ingested_at) with streaming state, so a copy re-sent at any later time is
dropped; edited versions have a new ``ingested_at`` and stay.  No watermark
is used because late records must never be discarded; the state holds one
key per distinct record and is spread over the shuffle partitions (use the
RocksDB state store for large state).

Each micro-batch writes its valid records to ``clean/batch_id=<n>`` and its
invalid ones to ``quarantine/batch_id=<n>``, replacing those folders.  A
batch replayed after a failure has the same id and the same records, so it
overwrites its own output: the clean table receives every record exactly
once.  Progress and state live in ``checkpoint``, so a restarted query
resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratingsrec.sources.ingest import quarantined_reviews, valid_reviews
from ratingsrec.sources.schemas import REVIEW_SCHEMA
from ratingsrec.sources.writers import write_table
from ratingsrec.streaming.sources import batch_folder

IDENTITY = ["review_id", "ingested_at"]


def distinct_records(records: DataFrame) -> DataFrame:
    """Drop records already seen with the same (review_id, ingested_at)."""
    return records.dropDuplicates(IDENTITY)


def start_ingest(
    records: DataFrame, clean: str, quarantine: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the ingestion query; ``available_now`` processes what has landed, then stops."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_table(valid_reviews(batch), batch_folder(clean, batch_id))
            write_table(quarantined_reviews(batch), batch_folder(quarantine, batch_id))
        finally:
            batch.unpersist()

    writer = distinct_records(records).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, clean: str) -> DataFrame:
    """All records the ingestion query has written so far."""
    return spark.read.parquet(clean).select(*REVIEW_SCHEMA.names)
