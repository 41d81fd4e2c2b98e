"""Scoring pairs, exact and approximate top-k, user subsets and nested lists."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingsrec.operators import scoring, topk

FACTOR_SCHEMA = "id int, features array<float>"


def _factors(spark, vectors):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in vectors.items()], FACTOR_SCHEMA)


def _brute_top_k(users, items, k):
    out = {}
    item_ids = sorted(items)
    for u, x in users.items():
        scores = [(np.float32(np.dot(np.asarray(x, float), np.asarray(items[i], float))), i) for i in item_ids]
        scores.sort(key=lambda s: (-s[0], s[1]))
        out[u] = [(i, float(s)) for s, i in scores[:k]]
    return out


def test_blocked_top_k_equals_brute_force_with_ties(spark):
    rng = np.random.default_rng(5)
    # Values on a coarse grid, so many scores tie and the id tie-break matters.
    users = {u: rng.integers(-3, 4, 3) / 4 for u in range(70)}
    users[69] = np.zeros(3)
    items = {i: rng.integers(0, 3, 3) / 2 for i in range(45)}
    got = topk.top_k_items(_factors(spark, users), _factors(spark, items), k=3, block_size=16).collect()
    by_user = {}
    for r in got:
        by_user.setdefault(r["user_no"], []).append((r["rank"], r["business_no"], r["score"]))
    expected = _brute_top_k(users, items, 3)
    assert set(by_user) == set(expected)
    for u, rows in by_user.items():
        rows.sort()
        assert [r[0] for r in rows] == [1, 2, 3]
        assert [(b, pytest.approx(s)) for _, b, s in rows] == expected[u]


def test_top_k_with_fewer_items_than_k(spark):
    users = {0: [1.0, 0.0], 1: [0.0, 1.0]}
    items = {7: [1.0, 2.0], 3: [2.0, 1.0]}
    got = topk.top_k_items(_factors(spark, users), _factors(spark, items), k=3).collect()
    assert sorted((r["user_no"], r["rank"], r["business_no"]) for r in got) == [(0, 1, 3), (0, 2, 7), (1, 1, 7), (1, 2, 3)]


def test_user_subset_rules(spark):
    train = spark.createDataFrame([(u,) for u in [5, 1, 2, 2, 9, 4]], "user_no int")
    assert [r[0] for r in topk.user_subset(train).collect()] == [1, 2, 4]
    picked = sorted(r[0] for r in topk.user_subset(train, [1, 1, 2, 77]).collect())
    assert picked == [1, 2]


def test_scoring_drop_and_nan(spark):
    users = _factors(spark, {0: [1.0, 2.0], 1: [0.5, 0.5]})
    items = _factors(spark, {10: [1.0, 1.0], 11: [2.0, 0.0]})
    pairs = spark.createDataFrame(
        [("a", 0, 10, 4.0), ("b", 1, 11, 2.0), ("c", 2, 10, 3.0), ("d", 0, 12, 5.0), ("e", 0, 10, 1.0)],
        "review_id string, user_no int, business_no int, stars double",
    )
    for limit in (0, 1000):
        scored = scoring.score_pairs(pairs, users, items, cold="drop", slices=3, broadcast_limit=limit)
        assert {r["review_id"]: r["prediction"] for r in scored.collect()} == {"a": 3.0, "b": 1.0, "e": 3.0}
        marked = scoring.score_pairs(pairs, users, items, cold="nan", slices=3, broadcast_limit=limit)
        nan = {r["review_id"]: r["prediction"] for r in marked.collect()}
        assert len(nan) == 5 and np.isnan(nan["c"]) and np.isnan(nan["d"]) and nan["a"] == 3.0
    train = spark.createDataFrame([(0, 10), (1, 11)], "user_no int, business_no int")
    kept = sorted(r["review_id"] for r in scoring.drop_cold_start(pairs, train).collect())
    assert kept == ["a", "b", "e"]


def test_nested_lists_round_trip(spark):
    ranked = spark.createDataFrame(
        [(0, 2, 5, 1.0), (0, 1, 7, 2.0), (1, 1, 3, 0.5)], "user_no int, rank int, business_no int, score float"
    )
    nested = topk.nest_recommendations(ranked)
    rows = {r["user_no"]: [(e["business_no"], e["rating"]) for e in r["recommendations"]] for r in nested.collect()}
    assert rows == {0: [(7, 2.0), (5, 1.0)], 1: [(3, 0.5)]}
    flat = topk.explode_recommendations(nested).orderBy("user_no", "position").collect()
    assert [(r["user_no"], r["position"], r["business_no"]) for r in flat] == [(0, 1, 7), (0, 2, 5), (1, 1, 3)]
    empty = nested.union(nested.sparkSession.createDataFrame([(9, [])], nested.schema))
    best = {r["user_no"]: (r["best_business_no"], r["best_rating"]) for r in topk.recommendation_fields(empty).collect()}
    assert best == {0: (7, 2.0), 1: (3, 0.5), 9: (None, None)}
    assert topk.explode_recommendations(empty).where(F.col("user_no") == 9).count() == 0


def test_approx_top_k_recall(spark):
    rng = np.random.default_rng(11)
    users = {u: rng.normal(size=3) for u in range(400)}
    items = {i: np.abs(rng.normal(size=3)) + 0.1 for i in range(300)}
    got = topk.approx_top_k_items(_factors(spark, users), _factors(spark, items), k=3).collect()
    exact = _brute_top_k(users, items, 3)
    good = total = 0
    seen = {}
    for r in got:
        seen.setdefault(r["user_no"], []).append(r)
        third = exact[r["user_no"]][-1][1]
        x = np.asarray(users[r["user_no"]], float)
        assert r["score"] == pytest.approx(float(np.float32(x @ np.asarray(items[r["business_no"]], float))), rel=1e-5)
        good += r["score"] >= third - 1e-6
    for u, rows in seen.items():
        assert len({r["business_no"] for r in rows}) == len(rows)
        scores = [r["score"] for r in sorted(rows, key=lambda r: r["rank"])]
        assert scores == sorted(scores, reverse=True)
    total = 3 * len(users)
    assert set(seen) == set(users)
    assert good / total >= 0.9


@pytest.mark.parametrize("n_items", [2000, 20_000])
def test_approx_top_k_recall_grows_with_the_catalogue(spark, n_items):
    rng = np.random.default_rng(12)
    x, y = rng.normal(size=(300, 10)), rng.normal(size=(n_items, 10))
    got = topk.approx_top_k_items(_factors(spark, dict(enumerate(x))), _factors(spark, dict(enumerate(y))), k=3).collect()
    third = np.sort(x @ y.T, axis=1)[:, -3]
    assert len(got) == 900
    assert sum(r["score"] >= third[r["user_no"]] - 1e-4 for r in got) / 900 >= 0.9


def test_search_leaves_out_boxes_that_cannot_matter():
    """Every user gets their exact best items, though few of the products are computed."""
    rng = np.random.default_rng(6)
    ids, y, x = rng.permutation(30_000), rng.normal(size=(30_000, 3)).round(1), rng.normal(size=(200, 3))
    boxes, looked_at = topk.ItemBoxes(ids, y), []

    class Counted(list):
        def __getitem__(self, n):
            looked_at.append(n)
            return super().__getitem__(n)

    boxes.vectors = Counted(boxes.vectors)
    for user in x:
        found, scores = boxes.search(user[None], 5)
        exact = (user[None] @ y.T).astype(np.float32)[0]
        assert np.allclose(scores[0], np.sort(exact)[::-1][:5])
        assert np.allclose(exact[np.argsort(ids)][found[0]], scores[0])
    assert len(looked_at) < 0.1 * len(x) * len(boxes.ids)


def test_search_holds_bounds_of_few_boxes_at_a_time():
    """Bounds of every box for every user would take more memory than the items, and more time than their scores."""
    rng = np.random.default_rng(3)
    items = rng.standard_normal((100_000, 3))
    users = np.array([1.0, 0.5, -0.5]) + 0.2 * rng.standard_normal((topk.TOGETHER, 3))
    users[7] = 0.0
    boxes = topk.ItemBoxes(np.arange(len(items)), items)
    tracemalloc.start()
    ids, scores = boxes.search(users, 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * len(users) * len(boxes.ids)
    assert ids[7].tolist() == [0, 1, 2]
    for n in range(0, len(users), 97):
        own = (items @ users[n]).astype(np.float32)
        assert ids[n].tolist() == np.lexsort((np.arange(len(own)), -own))[:3].tolist()


def test_factors_are_computed_once(spark):
    """Blocks are sized by counts; computing the factors again for each count would take longer than the search."""
    times = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            times.add(batch.num_rows)
            yield batch

    users = _factors(spark, {u: (u % 5, 1.0) for u in range(40)}).mapInArrow(counted, FACTOR_SCHEMA)
    items = _factors(spark, {b: (1.0, b % 3) for b in range(9)})
    assert topk.approx_top_k_items(users, items, 2).count() == 80 and times.value == 40


def test_few_factors_put_a_large_catalogue_into_one_block():
    """Every user meets every item block, so more blocks than a task's memory asks for multiply the work."""
    assert topk._block_counts(2_000_000, 2_000_000, 3 * 2_000_000, 8, None) == (16, 1)
    # Long vectors fill a block with fewer items.
    assert topk._block_counts(2_000_000, 2_000_000, 100 * 2_000_000, 8, None) == (16, 24)
    assert topk._block_counts(70, 45, 3 * 45, 8, 16) == (5, 2)
    assert topk._block_counts(0, 0, 0, 8, None) == (1, 1)
