"""Offsets against a plain reckoning, and rankings of the whole catalogue against known lists."""

from __future__ import annotations

import random

import pytest

from ratingsrec.operators import metrics, offsets
from ratingsrec.plans import jobs, queries


@pytest.fixture(scope="module")
def ratings(spark):
    rng = random.Random(4)
    rows = [(u, b, float(min(5, max(1, 3 + u % 3 - b % 2 + rng.randint(-1, 1))))) for u in range(60) for b in rng.sample(range(25), 9)]
    return rows, spark.createDataFrame(rows, "user_no int, business_no int, stars double")


def test_offsets_are_shrunken_means(ratings):
    rows, df = ratings
    mean, users, businesses = offsets.rating_offsets(df)
    m = sum(s for *_, s in rows) / len(rows)
    assert mean == pytest.approx(m)
    shrunken = lambda values: sum(values) / (len(values) + 5)
    by_business = {b: shrunken([s - m for _, x, s in rows if x == b]) for _, b, _ in rows}
    by_user = {u: shrunken([s - m - by_business[b] for x, b, s in rows if x == u]) for u, _, _ in rows}
    assert {r.business_no: r.business_no_offset for r in businesses.collect()} == pytest.approx(by_business)
    assert {r.user_no: r.user_no_offset for r in users.collect()} == pytest.approx(by_user)


def test_factors_improve_on_offsets(spark, ratings):
    _, df = ratings
    users, businesses = offsets.fit_with_offsets(df)
    test = spark.createDataFrame([(0, 1, 3.0), (0, 99, 5.0), (99, 1, 5.0)], "user_no int, business_no int, stars double")
    row = offsets.offset_errors(df, test, users, businesses).first()
    assert (row.n_train, row.n_test, row.n_scored) == (540, 3, 1)
    assert row.model_train_rmse < row.offset_train_rmse
    assert offsets.offset_errors(df, test.where("user_no = 99"), users, businesses).first().model_rmse is None


def test_job_keeps_its_laws_and_replaces_its_tables(spark, data_root, scratch):
    paths = [f"{data_root}/sf0.01/{t}.parquet" for t in ("reviews", "users", "businesses")]
    report, found = jobs.offset_recommend_job(spark, *paths, scratch)
    row = found.first()
    assert row.n_scored >= 100 and row.model_rmse <= 1.05 * row.offset_rmse
    assert row.model_train_rmse < row.offset_train_rmse
    users = spark.read.parquet(f"{scratch}/encoded").select("user_no")
    n = report.count()
    assert report.groupBy("user_no").count().where("count <> 3").count() == 0 and n % 3 == 0 and n <= 3 * users.distinct().count()
    jobs.offset_recommend_job(spark, *paths, scratch)
    assert spark.read.parquet(f"{scratch}/report").count() == n
    assert spark.read.parquet(f"{scratch}/metrics").count() == 1


def test_list_scores(spark):
    lists = spark.createDataFrame([(1, 1, 7), (1, 2, 8), (1, 3, 9), (2, 1, 7), (3, 1, 7)], "user_no int, rank int, business_no int")
    relevant = spark.createDataFrame([(1, 7), (1, 9), (1, 5), (2, 8)], "user_no int, business_no int")
    got = {r.user_no: (r.average_precision, r.precision_at_3) for r in metrics.list_scores(lists, relevant).collect()}
    assert got == {1: (pytest.approx((1 + 2 / 3) / 3), pytest.approx(2 / 3)), 2: (0.0, 0.0)}


def test_catalogue_metrics(spark, data_root):
    (row,) = queries.catalogue_ranking_metrics(spark, f"{data_root}/sf0.001").collect()
    assert row.n_users > 0 and row.factor_businesses >= 3
    assert all(0 <= x <= 1 for x in (row.factor_precision_at_3, row.factor_map, row.popular_precision_at_3, row.popular_map))
