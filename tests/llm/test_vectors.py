"""Vector links and searches against plain matrix products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingsrec.llm import vectors

BAD = [None, [0.0] * 8, [float("nan")] + [1.0] * 7, [float("inf")] * 8, [None] + [1.0] * 7]


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("id", F.lit("clash"))


def sample():
    rng = np.random.default_rng(2)
    base = rng.standard_normal((60, 8))
    near = base[rng.integers(0, 60, 500)] * rng.uniform(0.5, 2, (500, 1)) + rng.standard_normal((500, 8)) * 0.08
    x = np.concatenate([near, np.repeat(near[:1], 90, axis=0)]).astype(np.float32)
    return x, [None if i % 50 == 7 else int(i % 3) for i in range(len(x))]


@pytest.mark.parametrize("copies", [1, 4, 1000])
def test_links_match_all_pairs(spark, monkeypatch, copies):
    monkeypatch.setattr(vectors, "TILE", 64)
    monkeypatch.setattr(vectors, "COPIES", copies)
    x, labels = sample()
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(x, labels))]
    rows += [(1000 + i, v, 1) for i, v in enumerate(BAD)]
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    same = np.array([[a is not None and a == b for b in labels] for a in labels])
    linked = (unit @ unit.T >= 0.98) & same & ~np.eye(len(x), dtype=bool)
    root = np.arange(len(x))
    for _ in range(len(x)):
        root = np.minimum(root, np.where(linked, root, len(x)).min(axis=1))
    got = {r.vec_id: r for r in vectors.near_duplicates(table(spark, rows)).collect()}
    assert len(got) == len(rows)
    for i in range(len(x)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (linked[i].sum(), root[i], root[i] == i)
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(1000, 1005))


def test_cells_part_clusters_and_keep_copies_few(spark):
    """Vectors in tight clusters get many cells and few copies; random ones of many dimensions get few cells."""
    rng = np.random.default_rng(5)
    clustered = rng.standard_normal((20, 64))[rng.integers(0, 20, 1500)] + rng.standard_normal((1500, 64)) * 0.02
    rows = [(i, v.tolist(), int(i < 1500)) for i, v in enumerate(np.concatenate([clustered, rng.standard_normal((1500, 64))]))]
    distinct = table(spark, rows).select(F.col("vec_id").alias("id"), "label", F.lit(1).alias("copies"), "embedding")
    got = vectors.cells(distinct, 0.2).groupBy("label").agg(
        F.count("*").alias("rows"), F.count_if("home").alias("homes"), F.count_distinct("cell").alias("cells")
    )
    random, tight = sorted(got.collect())
    assert random.homes == tight.homes == 1500
    assert random.cells > 1 and random.rows <= 1.1 * vectors.COPIES * 1500
    assert tight.cells >= 16 and tight.rows <= 1.1 * vectors.COPIES * 1500


def test_search_recall_and_order(spark):
    rng = np.random.default_rng(4)
    x = (rng.standard_normal((3000, 32)) * rng.uniform(0.5, 1.5, (3000, 1))).astype(np.float32)
    x[100:140] = x[20]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(5000 + i, v, 0) for i, v in enumerate(BAD)]
    df = table(spark, rows).where("size(embedding) = 32 or vec_id = 5000")
    got = {}
    for r in vectors.nearest(df.where("vec_id % 20 = 0"), df).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r)
    assert got.keys() == set(range(0, 3000, 20))
    hits = 0
    for q, found in got.items():
        scores = x.astype(float) @ x[q].astype(float)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(len(x)), -scores))[:20]
        hits += len(set(best.tolist()) & {r.vec_id for r in found})
        assert [r.rank for r in found] == list(range(1, 21))
        assert [(-r.score, r.vec_id) for r in found] == sorted((-r.score, r.vec_id) for r in found)
        assert all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in found)
    assert hits / 20 / len(got) >= 0.9


def test_search_recall_with_a_long_vector(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((4000, 64))
    x[0] *= 10
    x[40:80] /= 1000
    df = table(spark, [(i, v.tolist(), 0) for i, v in enumerate(x.astype(np.float32))])
    got = {}
    for r in vectors.nearest(df.where("vec_id % 40 = 1"), df).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    scores = x @ x[1::40].T
    scores[np.arange(1, 4000, 40), np.arange(100)] = -np.inf
    best = np.argsort(-scores, axis=0)[:20].T
    assert sum(len(got[q] & set(b.tolist())) for q, b in zip(range(1, 4000, 40), best)) >= 0.9 * 20 * 100


@pytest.mark.parametrize("dimensions", [64, 128, 384])
def test_search_recall_of_random_vectors(dimensions):
    """Random directions have no near neighbours, which is the hardest case for an index."""
    x = np.random.default_rng(dimensions).standard_normal((4096, dimensions))
    index, hits = vectors.CollisionIndex(x), 0
    for q in range(0, 4096, 100):
        own = np.arange(4096) == q
        scores = np.where(own, -np.inf, x @ x[q])
        hits += len(set(np.argsort(-index.search(x[q], own, 20))[:20]) & set(np.argsort(-scores)[:20]))
    assert hits >= 0.9 * 20 * 41


def test_search_verifies_few_vectors_where_neighbours_are_near():
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((80, 64))
    x = np.repeat(centres, 50, axis=0) + 0.05 * rng.standard_normal((4000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    index = vectors.CollisionIndex(x)
    scores = index.search(x[7], np.arange(4000) == 7, 20)
    assert set(np.argsort(-scores)[:20]) == set(np.argsort(-np.where(np.arange(4000) == 7, -np.inf, x @ x[7]))[:20])
    assert np.count_nonzero(scores > -np.inf) < 400


def test_few_and_no_rows(spark):
    df = table(spark, [(i, [float(i), 1.0], 0) for i in range(5)])
    assert vectors.nearest(df.where("vec_id = 0"), df).count() == 4
    assert vectors.nearest(df, df.where("false")).count() == 0
    assert vectors.near_duplicates(df.where("false")).count() == 0


def test_best_rows_of_many_queries_at_once():
    """Copies tie, some candidates are ruled out, and a row with too few candidates gets fewer."""
    rng = np.random.default_rng(8)
    x, q = rng.integers(-2, 3, (3000, 4)).astype(float), rng.integers(-2, 3, (50, 4)).astype(float)
    ids = rng.permutation(3000)
    scores = q @ x.T
    scores[rng.random(scores.shape) < 0.3] = -np.inf
    scores[7, 5:] = -np.inf
    row, near, score = vectors.best_rows(q, x, ids, scores, 20)
    for n in range(50):
        best = [i for i in np.lexsort((ids, -scores[n])) if scores[n, i] > -np.inf][:20]
        assert near[row == n].tolist() == ids[best].tolist() and score[row == n].tolist() == scores[n, best].tolist()
