"""Scoring arriving reviews with kept dictionaries and a factor model.

Each distinct valid record is encoded with the batch-built dictionaries
(null index for an unknown id) and scored with the factor tables (null
prediction when either side has no vector).  Dictionaries and factors are
static tables joined to every micro-batch; the output goes to Spark's file
sink, whose commit log makes every scored row appear exactly once, also
across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratingsrec.functions.columns import dot
from ratingsrec.operators.encoding import lookup_by_index, lookup_index
from ratingsrec.sources.ingest import valid_reviews
from ratingsrec.streaming.ingest import distinct_records

SCORED_COLUMNS = ["review_id", "ingested_at", "user_no", "business_no", "stars", "prediction"]


def score_records(
    records: DataFrame,
    user_dict: DataFrame,
    business_dict: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
) -> DataFrame:
    """Encode and score review records (batch or stream)."""
    rows = valid_reviews(records).select("review_id", "ingested_at", "user_id", "business_id", "stars")
    rows = lookup_index(rows, user_dict, "user_id", "user_no", "left")
    rows = lookup_index(rows, business_dict, "business_id", "business_no", "left")
    ux = user_factors.select(F.col("id").alias("user_no"), F.col("features").alias("_x"))
    iy = item_factors.select(F.col("id").alias("business_no"), F.col("features").alias("_y"))
    scored = lookup_by_index(lookup_by_index(rows, ux, "user_no", "left"), iy, "business_no", "left")
    prediction = F.when(F.col("_x").isNotNull() & F.col("_y").isNotNull(), dot("_x", "_y").cast("float"))
    return scored.withColumn("prediction", prediction).select(*SCORED_COLUMNS)


def start_scoring(
    records: DataFrame,
    user_dict: DataFrame,
    business_dict: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the scoring query writing Parquet to ``output``."""
    scored = score_records(distinct_records(records), user_dict, business_dict, user_factors, item_factors)
    writer = scored.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(output)


def read_scored(spark: SparkSession, output: str) -> DataFrame:
    """Rows the scoring query has committed."""
    return spark.read.parquet(output).select(*SCORED_COLUMNS)
