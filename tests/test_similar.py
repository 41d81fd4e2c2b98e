"""Similar items against counting every pair, however few likes make a user heavy."""

from __future__ import annotations

import random

import pytest

from ratingsrec.operators import similar


def brute_force(likes, k=3):
    users = {}
    for user, item in likes:
        users.setdefault(item, set()).add(user)
    want = set()
    for a, liked in users.items():
        scored = [(-len(liked & users[b]) / len(liked | users[b]), b) for b in users if b != a and liked & users[b]]
        want |= {(a, rank, b, len(liked & users[b]), -s) for rank, (s, b) in enumerate(sorted(scored)[:k], 1)}
    return want


@pytest.mark.parametrize("heavy", [0, 3, 10, 1000])
def test_same_as_counting_every_pair(spark, heavy):
    rng = random.Random(heavy)
    items = [f"b{n:02}" for n in range(40)]
    likes = [(f"u{u}", rng.choice(items[: 10 + u])) for u in range(30) for _ in range(rng.randint(1, 8))]
    likes += [(name, item) for name, share in (("most", 0.9), ("half", 0.5)) for item in items if rng.random() < share]
    likes += [("alone", "only"), *likes[:20]]
    rows = spark.createDataFrame(likes, "user string, item string")
    assert {tuple(r) for r in similar.similar_items(rows, heavy_likes=heavy).collect()} == brute_force(likes)


def test_a_heavy_user_makes_no_pairs(spark):
    """2,000 businesses that one user likes are a single class, not two million pairs."""
    rows = spark.createDataFrame([("most", f"b{n:04}") for n in range(2000)], "user string, item string")
    got = similar.similar_items(rows).collect()
    assert len(got) == 6000 and {r.similarity for r in got} == {1.0}
    assert {r.similar for r in got} == {"b0000", "b0001", "b0002", "b0003"}


def test_no_likes(spark):
    assert similar.similar_items(spark.createDataFrame([], "user string, item string")).count() == 0


def test_pairs_hold_numbers_only(spark):
    """There are far more pairs than items, so ids and lists of users must not travel with them."""
    rows = spark.createDataFrame([("u1", "b1"), ("u1", "b2"), ("u2", "b1")], "user string, item string")
    plan = similar.similar_items(rows)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(x#" in plan and "partial_first(a#" not in plan
