"""Validation, quarantine, dimension loads and the current-reviews table."""

from __future__ import annotations

import datetime as dt

import pytest

from ratingsrec.sources import ingest
from ratingsrec.sources.schemas import REVIEW_SCHEMA


def _ts(day: int, sec: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, 0, 0, sec)


def _review(rid, user, biz, stars, day, text="t"):
    return (rid, user, biz, stars, 0, 0, 0, text, _ts(day), _ts(day, 30))


def _frame(spark, rows):
    return spark.createDataFrame(rows, REVIEW_SCHEMA)


def test_json_ingest_drop_and_fail(spark, scratch):
    src = f"{scratch}/reviews.jsonl"
    # Records made up for the test; the last line is deliberately malformed.
    lines = [
        '{"review_id": "r1", "user_id": "u1", "business_id": "b1", "stars": 5, "date": "2024-01-01T00:00:00Z", "ingested_at": "2024-01-01T00:00:01Z"}',
        '{"review_id": "r2", "user_id": null, "business_id": "b1", "stars": 4.0}',
        '{"review_id": "r3", "user_id": "u2", "business_id": "b2"}',
        '{"review_id": "r4", "user_id": "", "business_id": " ", "stars": 1}',
        '{"review_id": "r5", this line is malformed',
    ]
    with open(src, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    clean = ingest.ingest_reviews(spark, src, f"{scratch}/clean", f"{scratch}/quarantine")
    assert sorted(r["review_id"] for r in clean.collect()) == ["r1", "r4"]
    reasons = {r["review_id"]: r["reason"] for r in spark.read.parquet(f"{scratch}/quarantine").collect()}
    assert reasons == {"r2": "user_id", "r3": "stars", None: "user_id"}
    again = ingest.ingest_reviews(spark, src, f"{scratch}/clean", f"{scratch}/quarantine")
    assert again.count() == 2 and spark.read.parquet(f"{scratch}/quarantine").count() == 3
    with pytest.raises(ingest.InvalidRecordsError, match="3 review records"):
        ingest.ingest_reviews(spark, src, f"{scratch}/clean2", f"{scratch}/quarantine2", policy="fail")


def test_dimension_keys_must_be_unique(spark, scratch):
    rows = spark.createDataFrame([("u1", "A"), ("u1", "B"), (None, "C")], "user_id string, name string")
    with pytest.raises(ingest.DuplicateKeyError, match="1 user_id"):
        ingest.ingest_dimension(spark, rows, "user_id", "users", f"{scratch}/c", f"{scratch}/q")
    ok = spark.createDataFrame([("u1", "A"), (None, "C")], "user_id string, name string")
    clean = ingest.ingest_dimension(spark, ok, "user_id", "users", f"{scratch}/c", f"{scratch}/q")
    assert clean.count() == 1 and spark.read.parquet(f"{scratch}/q").count() == 1
