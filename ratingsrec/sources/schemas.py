"""Declared schemas of the three inputs.

Inputs are always read with one of these schemas, never inferred: inference
costs a full pass over JSON, and it types ``stars`` as long or double
depending on how the numbers happen to be written.
"""

from __future__ import annotations

from pyspark.sql import types as T

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("useful", T.IntegerType()),
        T.StructField("funny", T.IntegerType()),
        T.StructField("cool", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# The rating view of a review record: its key, the two ids and the rating.
RATING_SCHEMA = T.StructType([REVIEW_SCHEMA[c] for c in ("review_id", "user_id", "business_id", "stars")])

USER_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("review_count", T.IntegerType()),
        T.StructField("member_since", T.TimestampType()),
        T.StructField("useful", T.IntegerType()),
        T.StructField("fans", T.IntegerType()),
        T.StructField("average_stars", T.DoubleType()),
        T.StructField("elite", T.StringType()),
        T.StructField("friends", T.ArrayType(T.StringType())),
    ]
)

USER_NAME_SCHEMA = T.StructType([USER_SCHEMA["user_id"], USER_SCHEMA["name"]])

DAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")

BUSINESS_SCHEMA = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("review_count", T.IntegerType()),
        T.StructField("is_open", T.IntegerType()),
        T.StructField("categories", T.StringType()),
        T.StructField("hours", T.StructType([T.StructField(d, T.StringType()) for d in DAYS])),
    ]
)

BUSINESS_NAME_SCHEMA = T.StructType([BUSINESS_SCHEMA["business_id"], BUSINESS_SCHEMA["name"]])
