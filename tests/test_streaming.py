"""Streaming jobs over records landing in batches, with a restart in the middle."""

from __future__ import annotations

import datetime as dt

import numpy as np

from ratingsrec.operators.encoding import build_dictionary
from ratingsrec.sources.schemas import REVIEW_SCHEMA
from ratingsrec.streaming import ingest, score, upsert
from ratingsrec.streaming.sources import review_stream


def _r(rid, user, biz, stars, minute):
    t = dt.datetime(2024, 5, 1, 12, minute)
    return (rid, user, biz, stars, 0, 0, 0, "t", t, t)


# Review records made up for the test.
BATCH_1 = [_r("r1", "u1", "b1", 4.0, 1), _r("r2", "u1", "b2", 5.0, 2), _r("r3", None, "b2", 3.0, 3)]
# r1 is edited down to 2 stars; r2 is re-sent as an exact copy; r4 arrives late.
BATCH_2 = [_r("r1", "u1", "b1", 2.0, 9), _r("r2", "u1", "b2", 5.0, 2), _r("r4", "u2", "b1", 3.0, 0)]


def _land(spark, landing, rows):
    spark.createDataFrame(rows, REVIEW_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_ingest_stream_exactly_once_across_restart(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    for rows in (BATCH_1, BATCH_2):
        _land(spark, landing, rows)
        _run(ingest.start_ingest(review_stream(spark, landing), f"{out}/clean", f"{out}/quarantine", f"{out}/ckpt"))
    got = sorted((r["review_id"], r["stars"]) for r in ingest.read_ingested(spark, f"{out}/clean").collect())
    assert got == [("r1", 2.0), ("r1", 4.0), ("r2", 5.0), ("r4", 3.0)]
    assert spark.read.parquet(f"{out}/quarantine").count() == 1
    _run(ingest.start_ingest(review_stream(spark, landing), f"{out}/clean", f"{out}/quarantine", f"{out}/ckpt"))
    assert ingest.read_ingested(spark, f"{out}/clean").count() == 4


def test_user_factors_follow_edits(spark, scratch):
    """An edit changes stars and user, a late record is outdated, and an unknown business does not count."""
    first = [_r("r1", "u1", "b1", 4.0, 5), _r("r2", "u1", "b2", 2.0, 6), _r("r3", "u2", "b1", 1.0, 7), _r("r4", "u3", "b9", 5.0, 8)]
    second = [_r("r1", "u1", "b1", 5.0, 20), _r("r3", "u1", "b2", 3.0, 21), _r("r2", "u9", "b1", 1.0, 1), _r("r5", "u1", "b1", 1.0, 22)]
    for rows in (first, second):
        _land(spark, f"{scratch}/landing", rows)
        stream = review_stream(spark, f"{scratch}/landing")
        _run(upsert.start_upsert(stream, f"{scratch}/t", f"{scratch}/q", f"{scratch}/ckpt", pair_state=f"{scratch}/p", threshold=None))
    vectors = {"b1": [0.5, 1.0, 0.25], "b2": [1.5, 0.125, 1.0]}
    businesses = spark.createDataFrame([("b1", 0, 9), ("b2", 1, 5)], "business_id string, business_no int, n_reviews long")
    factors = spark.createDataFrame(list(enumerate(vectors.values())), "id int, features array<float>")
    (got,) = upsert.read_user_factors(spark, f"{scratch}/p", businesses, factors).collect()
    rated = [("b1", 5.0), ("b2", 2.0), ("b2", 3.0), ("b1", 1.0)]
    y, stars = np.array([vectors[b] for b, _ in rated]), np.array([s for _, s in rated])
    want = np.linalg.solve(y.T @ y + 0.01 * len(rated) * np.eye(3), y.T @ stars)
    assert (got.user_id, got.n_reviews) == ("u1", 4)
    np.testing.assert_allclose(got.features, want, rtol=1e-9)


def test_scoring_stream_marks_unknown_ids(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    known = spark.createDataFrame([("u1", "b1"), ("u1", "b2"), ("u2", "b2")], "user_id string, business_id string")
    user_dict = build_dictionary(known, "user_id", "user_no")
    business_dict = build_dictionary(known, "business_id", "business_no")
    uf = spark.createDataFrame([(0, [1.0, 2.0])], "id int, features array<float>")
    bf = spark.createDataFrame([(0, [1.0, 1.0]), (1, [3.0, 0.0])], "id int, features array<float>")
    for rows in (BATCH_1, BATCH_2):
        _land(spark, landing, rows)
        _run(score.start_scoring(review_stream(spark, landing), user_dict, business_dict, uf, bf, f"{out}/s", f"{out}/ckpt"))
    got = {(r["review_id"], r["stars"]): (r["user_no"], r["business_no"], r["prediction"]) for r in score.read_scored(spark, f"{out}/s").collect()}
    assert got == {
        ("r1", 4.0): (0, 1, 3.0),
        ("r1", 2.0): (0, 1, 3.0),
        ("r2", 5.0): (0, 0, 3.0),
        ("r4", 3.0): (1, 1, None),
    }
