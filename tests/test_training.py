"""Factor models: the normal equations, non-negativity, learning, tuning, fixed starts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingsrec.operators import metrics, scoring, training


def _planted(spark):
    """Ratings of users u < 200 and items i < 100 from an exact rank-2 signal, split into train and test."""
    train, test = [], []
    for u in range(200):
        for i in range(100):
            r = 1 + ((u % 5) * (i % 4) + (4 - u % 5) * (3 - i % 4)) / 3
            if (31 * u + 17 * i + u * i) % 7 >= 3:
                continue
            if (13 * u + 7 * i) % 11 < 2:
                test.append((u, i, float(r)))
            else:
                train.append((u, i, float(r)))
    schema = "user_no int, business_no int, stars double"
    return spark.createDataFrame(train, schema), spark.createDataFrame(test, schema)


def _user_law_residual(ratings, users, items, reg):
    worst = 0.0
    by_user = {}
    for u, i, r in ratings:
        by_user.setdefault(u, []).append((i, r))
    for u, rows in by_user.items():
        y = np.array([items[i] for i, _ in rows], float)
        r = np.array([r for _, r in rows], float)
        a = y.T @ y + reg * len(rows) * np.eye(y.shape[1])
        b = y.T @ r
        x = np.asarray(users[u], float)
        worst = max(worst, float(np.linalg.norm(a @ x - b) / max(np.linalg.norm(b), 1e-9)))
    return worst


def test_planted_signal_is_learned(spark):
    train, test = _planted(spark)
    assert (train.count(), test.count()) == (6056, 1340)
    model = training.fit_als(train, rank=3, reg_param=0.01, max_iter=10, seed=42, num_user_blocks=2, num_item_blocks=2)
    uf, itf = training.factor_tables(model)
    scored = scoring.score_pairs(test, uf, itf, cold="nan")
    rmse = metrics.rmse_summary(scored).first()["rmse"]
    mean = train.agg(F.avg("stars")).first()[0]
    baseline = test.agg(F.sqrt(F.avg(F.pow(F.col("stars") - F.lit(mean), 2)))).first()[0]
    assert rmse < 0.2 < baseline


def test_users_satisfy_normal_equations(spark):
    train, _ = _planted(spark)
    model = training.fit_als(train, **dict(training.FIXED_JOB_PARAMS, seed=42))
    uf, itf = training.factor_tables(model)
    users = {r["id"]: r["features"] for r in uf.collect()}
    items = {r["id"]: r["features"] for r in itf.collect()}
    ratings = [(r[0], r[1], r[2]) for r in train.collect()]
    assert _user_law_residual(ratings, users, items, 0.01) < 1e-3
    longf = training.factors_long(uf, itf)
    assert longf.where(F.col("side") == "user").count() == train.select("user_no").distinct().count()


def test_nonnegative_factors(spark):
    train, _ = _planted(spark)
    model = training.fit_als(train, rank=2, reg_param=0.01, max_iter=1, nonnegative=True, seed=42)
    values = [v for r in training.factors_long(*training.factor_tables(model)).collect() for v in r["features"]]
    assert min(values) >= 0.0 and all(np.isfinite(values))


def test_tuning_picks_lowest_and_alpha_twins_tie(spark):
    train, _ = _planted(spark)
    best, table = training.tune_als(spark, train)
    rows = sorted(table.collect(), key=lambda r: r["point"])
    assert len(rows) == 8 and sum(r["chosen"] for r in rows) == 1
    chosen = next(r for r in rows if r["chosen"])
    assert chosen["validation_rmse"] == min(r["validation_rmse"] for r in rows)
    assert chosen["alpha"] == 1.0
    for a, b in zip(rows[0::2], rows[1::2]):
        assert (a["alpha"], b["alpha"]) == (1.0, 2.0) and a["validation_rmse"] == b["validation_rmse"]
    assert best.rank == chosen["rank"]
    assert best.userFactors.count() == train.select("user_no").distinct().count()


def test_tuning_does_not_depend_on_row_order_or_partitions(spark):
    train, _ = _planted(spark)
    results = []
    for df in (train.repartition(7), train.orderBy(F.desc("stars")).coalesce(1)):
        _, table = training.tune_als(spark, df, num_user_blocks=3, num_item_blocks=2)
        results.append([r["validation_rmse"] for r in table.orderBy("point").collect()])
    assert results[0] == pytest.approx(results[1], rel=1e-6)


def test_fixed_start_matches_numpy(spark):
    rng = np.random.default_rng(2)
    ratings = [(int(u), int(i), float(rng.integers(1, 6))) for u, i in {(rng.integers(30), rng.integers(12)) for _ in range(160)}]
    ratings += ratings[:10]
    df = spark.createDataFrame(ratings, "user_no int, business_no int, stars double")
    users0 = {u: rng.normal(size=3) for u in {r[0] for r in ratings}}
    start = spark.createDataFrame([(u, [float(x) for x in v]) for u, v in users0.items()], "id int, features array<float>")
    got_u, got_i = training.fixed_start_als(df, start, rounds=3, reg_param=0.1)
    x = {u: np.asarray(v, np.float32).astype(float) for u, v in users0.items()}
    y = {}
    for _ in range(3):
        for side, fixed, out in (("i", x, y), ("u", y, x)):
            groups = {}
            for u, i, r in ratings:
                key, other = (i, u) if side == "i" else (u, i)
                groups.setdefault(key, []).append((fixed[other], r))
            for key, rows in groups.items():
                v = np.array([a for a, _ in rows])
                r = np.array([b for _, b in rows])
                out[key] = np.linalg.solve(v.T @ v + 0.1 * len(rows) * np.eye(3), v.T @ r)
    for r in got_u.collect():
        assert np.allclose(r["features"], x[r["id"]], rtol=1e-9, atol=1e-9)
    for r in got_i.collect():
        assert np.allclose(r["features"], y[r["id"]], rtol=1e-9, atol=1e-9)


def test_empty_training_set_is_an_error(spark):
    empty = spark.createDataFrame([], "user_no int, business_no int, stars double")
    with pytest.raises(ValueError, match="empty"):
        training.fit_als(empty)


def test_factor_table_scoring_and_top_k_match_mllib(spark):
    from ratingsrec.operators import topk

    train, test = _planted(spark)
    model = training.fit_als(train, rank=3, reg_param=0.1, max_iter=3, seed=42, num_user_blocks=2, num_item_blocks=2)
    uf, itf = training.factor_tables(model)
    ours = {(r["user_no"], r["business_no"]): r["prediction"] for r in scoring.score_pairs(test, uf, itf).collect()}
    theirs = {(r["user_no"], r["business_no"]): r["prediction"] for r in model.transform(test).collect()}
    assert ours.keys() == theirs.keys()
    assert all(abs(ours[k] - theirs[k]) <= 1e-4 * max(1.0, abs(theirs[k])) for k in ours)
    users = spark.createDataFrame([(u,) for u in (0, 5, 17)], "user_no int")
    mine = {}
    for r in topk.top_k_items(uf.join(users.withColumnRenamed("user_no", "id"), "id", "left_semi"), itf, 3).collect():
        mine.setdefault(r["user_no"], []).append(r["score"])
    ref = {r["user_no"]: [e["rating"] for e in r["recommendations"]] for r in model.recommendForUserSubset(users, 3).collect()}
    assert mine.keys() == ref.keys()
    for u in ref:
        assert sorted(mine[u], reverse=True) == pytest.approx(sorted(ref[u], reverse=True), rel=1e-5)


def test_block_counts_follow_the_data(spark, data_root, monkeypatch):
    assert training.block_counts(10**11, 2 * 10**9, 10**6) == {"num_user_blocks": 5000, "num_item_blocks": 5000}
    assert training.block_counts(100, 10, 10**8) == {"num_user_blocks": 10, "num_item_blocks": 20}
    monkeypatch.setattr(training, "BLOCK_RATINGS", 20)
    made, make_als = [], training.make_als
    monkeypatch.setattr(training, "make_als", lambda **params: made.append(params) or make_als(**params))
    from ratingsrec.plans import queries

    n = queries.split_reviews(spark, f"{data_root}/sf0.001").where("subset = 'train'").count()
    for query in (queries.als_fit, queries.als_fit_nonnegative, queries.chained_model_score):
        query(spark, f"{data_root}/sf0.001")
    assert made[0]["num_user_blocks"] == made[0]["num_item_blocks"] == -(-n // 20) > 10
    assert len(made) == 3 and all(m["num_user_blocks"] > 10 for m in made)
