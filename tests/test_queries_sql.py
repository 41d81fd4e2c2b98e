"""Named queries against their SQL statements run in DuckDB, on real and odd tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from ratingsrec.plans import queries as q

SQL_QUERIES = [
    "scan_reviews",
    "ingest_reviews",
    "project_ratings",
    "sample_reviews",
    "build_user_dictionary",
    "build_business_dictionary",
    "encode_ratings",
    "split_reviews",
    "filter_relevant",
    "drop_cold_start",
    "distinct_users",
    "user_subset",
    "user_name_lookup",
    "business_name_lookup",
    "distinct_name_pairs",
    "scan_users",
    "scan_businesses",
    "ingest_users",
    "ingest_businesses",
    "apply_dictionaries",
    "mean_baseline_rmse",
    "cold_start_counts",
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("reviews", "users", "businesses"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_query_equals_its_sql(spark, folder, duck, name):
    got = _rows(getattr(q, name)(spark, folder).collect())
    want = _rows(duck.execute(getattr(q, f"{name.upper()}_SQL")).fetchall())
    assert len(got) == len(want)
    assert got == want


def test_approx_counts_within_bound(spark, folder, duck):
    est = q.approx_id_counts(spark, folder).first()
    exact = duck.execute(
        "SELECT count(DISTINCT user_id), count(DISTINCT business_id) FROM reviews"
        " WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL"
    ).fetchone()
    assert abs(est["n_users"] - exact[0]) <= 0.05 * exact[0]
    assert abs(est["n_businesses"] - exact[1]) <= 0.05 * exact[1]
