"""RMSE and ranking metrics: a hand-computed case and a brute-force comparison."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.ml.evaluation import RankingEvaluator, RegressionEvaluator
from pyspark.sql import functions as F

from ratingsrec.operators import metrics

HAND_CASE = [
    (0, 1, 5.0, 4.0),
    (0, 2, 1.0, 4.5),
    (0, 3, 4.0, 2.0),
    (0, 4, 3.0, 3.0),
    (1, 1, 4.0, 1.0),
    (1, 2, 2.0, 3.0),
    (2, 3, 2.0, 5.0),
]
SCHEMA = "user_no int, business_no int, stars double, prediction float"


def _as_dict(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_hand_case_rmse(spark):
    preds = spark.createDataFrame(HAND_CASE, SCHEMA)
    row = metrics.rmse_of(preds).first()
    assert row["rmse"] == pytest.approx(math.sqrt(36.25 / 7), abs=1e-9)
    assert row["n"] == 7
    ref = RegressionEvaluator(metricName="rmse", labelCol="stars", predictionCol="prediction").evaluate(preds)
    assert row["rmse"] == pytest.approx(ref, abs=1e-9)


def test_hand_case_ranking_modes(spark):
    pairs = metrics.scored_pairs(spark.createDataFrame(HAND_CASE, SCHEMA))
    ranked = _as_dict(metrics.ranking_per_user(pairs, 3), "user_no")
    assert set(ranked) == {0, 1}
    assert ranked[0]["average_precision"] == pytest.approx(7 / 18)
    assert ranked[1]["average_precision"] == pytest.approx(1 / 2)
    assert ranked[0]["hits_at_3"] == 2 and ranked[0]["n_relevant"] == 3
    legacy = _as_dict(metrics.ranking_legacy(pairs, 3), "user_no")
    assert legacy[0]["average_precision"] == pytest.approx(2 / 3)
    assert legacy[1]["average_precision"] == pytest.approx(1 / 2)
    maps = {r["mode"]: r["map"] for r in metrics.mean_average_precision(pairs).collect()}
    assert maps["ranked"] == pytest.approx(0.444444, abs=1e-6)
    assert maps["legacy"] == pytest.approx(0.583333, abs=1e-6)
    prec = {(r["mode"], r["k"]): r["precision"] for r in metrics.precision_at_k(pairs, (3, 5)).collect()}
    assert prec == pytest.approx({("ranked", 3): 0.5, ("ranked", 5): 0.3, ("legacy", 3): 0.5, ("legacy", 5): 0.3})


def test_repeated_pair_counts_twice_in_rmse_once_in_ranking(spark):
    rows = [(0, 1, 1.0, 3.0), (0, 1, 5.0, 3.0), (0, 2, 1.0, 2.0)]
    preds = spark.createDataFrame(rows, SCHEMA)
    assert metrics.rmse_of(preds).first()["n"] == 3
    sets = _as_dict(metrics.relevant_sets(metrics.scored_pairs(preds)), "user_no")
    assert sets[0]["relevant"] == [1]


def _brute_force(rows, k=3):
    by_user = {}
    for u, b, s, p in rows:
        d = by_user.setdefault(u, {})
        old = d.get(b, (p, False))
        d[b] = (p, old[1] or s > 2)
    out = {}
    for u, d in by_user.items():
        relevant = sorted(b for b, (_, r) in d.items() if r)
        if not relevant:
            continue
        ranked = [b for b, _ in sorted(d.items(), key=lambda kv: (-kv[1][0], kv[0]))][:k]
        scored_ids = sorted(d)[:k]

        def ap(lst, truth):
            hits, total = 0, 0.0
            for i, x in enumerate(lst, 1):
                if x in truth:
                    hits += 1
                    total += hits / i
            return total / len(truth)

        def prec(lst, truth, kk):
            return sum(1 for x in lst[:kk] if x in truth) / kk

        out[u] = {
            "ranked_ap": ap(ranked, set(relevant)),
            "ranked_p3": prec(ranked, set(relevant), 3),
            "ranked_p5": prec(ranked, set(relevant), 5),
            "legacy_ap": ap(relevant, set(scored_ids)),
            "legacy_p3": prec(relevant, set(scored_ids), 3),
            "legacy_p5": prec(relevant, set(scored_ids), 5),
            "ranked": ranked,
        }
    return out


def test_bounded_metrics_equal_list_formulas(spark):
    rng = random.Random(7)
    rows = []
    for u in range(60):
        n = rng.choice([1, 2, 3, 5, 12])
        for _ in range(n):
            b = rng.randrange(25)
            rows.append((u, b, float(rng.randint(1, 5)), float(rng.choice([0.5, 1.0, 1.5, 2.0, 2.5]) + (b % 3) / 8)))
    # The same pair always carries one prediction, as a factor model gives.
    pred_of = {}
    rows = [(u, b, s, pred_of.setdefault((u, b), p)) for u, b, s, p in rows]
    expected = _brute_force(rows)
    pairs = metrics.scored_pairs(spark.createDataFrame(rows, SCHEMA).repartition(5))
    ranked = _as_dict(metrics.ranking_per_user(pairs), "user_no")
    legacy = _as_dict(metrics.ranking_legacy(pairs), "user_no")
    assert set(ranked) == set(expected) == set(legacy)
    for u, e in expected.items():
        assert ranked[u]["average_precision"] == pytest.approx(e["ranked_ap"])
        assert ranked[u]["precision_at_3"] == pytest.approx(e["ranked_p3"])
        assert legacy[u]["average_precision"] == pytest.approx(e["legacy_ap"])
        assert legacy[u]["precision_at_3"] == pytest.approx(e["legacy_p3"])
    prec = {(r["mode"], r["k"]): r["precision"] for r in metrics.precision_at_k(pairs, (3, 5)).collect()}
    n = len(expected)
    assert prec[("ranked", 5)] == pytest.approx(sum(e["ranked_p5"] for e in expected.values()) / n)
    assert prec[("legacy", 5)] == pytest.approx(sum(e["legacy_p5"] for e in expected.values()) / n)
    lists = _as_dict(metrics.predicted_lists(pairs), "user_no")
    for u, e in expected.items():
        assert lists[u]["predicted"][:3] == e["ranked"]


def test_ranked_mode_equals_mllib_ranking_evaluator(spark):
    rng = random.Random(3)
    rows = []
    for u in range(30):
        for b in rng.sample(range(40), rng.randint(1, 8)):
            rows.append((u, b, float(rng.randint(1, 5)), rng.random() * 5))
    pairs = metrics.scored_pairs(spark.createDataFrame(rows, SCHEMA))
    lists = metrics.ranking_pairs(pairs, 3).select(
        F.col("ranked").cast("array<double>").alias("prediction"), F.col("truth").cast("array<double>").alias("label")
    )
    ours = {r["mode"]: r["map"] for r in metrics.mean_average_precision(pairs).collect()}["ranked"]
    theirs = RankingEvaluator(metricName="meanAveragePrecision", predictionCol="prediction", labelCol="label").evaluate(lists)
    assert ours == pytest.approx(theirs)
    p3 = {(r["mode"], r["k"]): r["precision"] for r in metrics.precision_at_k(pairs, (3,)).collect()}[("ranked", 3)]
    ev = RankingEvaluator(metricName="precisionAtK", k=3, predictionCol="prediction", labelCol="label")
    assert p3 == pytest.approx(ev.evaluate(lists))


def test_rmse_summary_counts_nan_as_dropped(spark):
    rows = [(0, 1, 5.0, 4.0), (0, 2, 1.0, float("nan")), (1, 3, 3.0, float("nan"))]
    row = metrics.rmse_summary(spark.createDataFrame(rows, SCHEMA)).first()
    assert (row["n_scored"], row["n_dropped"]) == (1, 2)
    assert row["rmse"] == pytest.approx(1.0)
    empty = metrics.rmse_summary(spark.createDataFrame([(0, 1, 5.0, float("nan"))], SCHEMA)).first()
    assert empty["rmse"] is None and empty["n_scored"] == 0


def test_rank_predictions_with_a_dominant_user(spark):
    rng = random.Random(9)
    # User 0 holds most pairs, as a heavy reviewer would.
    rows = [(0, b, 4.0, float(rng.randint(0, 20)) / 4) for b in range(400)]
    rows += [(u, b, 2.0, float(rng.randint(0, 8)) / 2) for u in range(1, 40) for b in rng.sample(range(50), 4)]
    pairs = metrics.scored_pairs(spark.createDataFrame(rows, SCHEMA).repartition(6))
    got = {(r["user_no"], r["business_no"]): r["rank"] for r in metrics.rank_predictions(pairs).collect()}
    expected = {}
    by_user = {}
    for u, b, _, p in rows:
        by_user.setdefault(u, {})[b] = p
    for u, d in by_user.items():
        for rank, (b, _) in enumerate(sorted(d.items(), key=lambda kv: (-kv[1], kv[0])), 1):
            expected[(u, b)] = rank
    assert got == expected
