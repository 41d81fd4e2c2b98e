"""Name lookups, attached names, report shape and order, ids round trip."""

from __future__ import annotations

from ratingsrec.operators import enrich
from ratingsrec.plans import queries
from ratingsrec.plans.layout import table_path
from ratingsrec.sources import readers

RECS = "user_no int, rank int, business_no int, score float"


def _dicts(spark):
    user_dict = spark.createDataFrame([("u-a", 0, 3), ("u-b ", 1, 2), ("u-c", 2, 1)], "user_id string, user_no int, n_reviews bigint")
    business_dict = spark.createDataFrame([("b-x", 0, 5), ("b-y", 1, 4), ("b-z", 2, 1)], "business_id string, business_no int, n_reviews bigint")
    # Names are made up for the test; one user id differs only by a trailing blank.
    users = spark.createDataFrame([("u-a", "Ann"), ("u-b", "Bob"), ("u-c", None)], "user_id string, name string")
    businesses = spark.createDataFrame([("b-x", "Cafe"), ("b-y", "Cafe")], "business_id string, name string")
    return user_dict, business_dict, users, businesses


def test_named_recommendations_keep_rows_without_names(spark):
    user_dict, business_dict, users, businesses = _dicts(spark)
    recs = spark.createDataFrame([(0, 1, 0, 3.0), (1, 1, 2, 2.0), (2, 1, 1, 1.0), (2, 2, 0, 0.5)], RECS)
    named = enrich.named_recommendations(recs, user_dict, business_dict, users, businesses)
    got = sorted(tuple(r) for r in named.collect())
    assert got == [
        (0, "Ann", 1, 0, "Cafe", 3.0),
        (1, None, 1, 2, None, 2.0),
        (2, None, 1, 1, "Cafe", 1.0),
        (2, None, 2, 0, "Cafe", 0.5),
    ]
    pairs = enrich.distinct_name_pairs(
        enrich.name_lookup(user_dict, users, "user_id", "user_no"),
        enrich.name_lookup(business_dict, businesses, "business_id", "business_no"),
    )
    assert sorted(tuple(r) for r in pairs.collect()) == sorted(
        [("user", 0, "Ann"), ("user", 2, None), ("business", 0, "Cafe"), ("business", 1, "Cafe")], key=repr
    )


def test_report_shape_order_and_ids(spark):
    user_dict, business_dict, users, businesses = _dicts(spark)
    recs = spark.createDataFrame([(1, 1, 2, 5.0), (1, 2, 0, 5.0), (0, 1, 1, 2.0), (0, 2, 2, 1.0)], RECS)
    ordered = enrich.order_report(recs).orderBy("position").collect()
    assert [(r["position"], r["user_no"], r["business_no"]) for r in ordered] == [(1, 0, 2), (2, 0, 1), (3, 1, 2), (4, 1, 0)]
    report = enrich.project_report(enrich.named_recommendations(recs, user_dict, business_dict, users, businesses))
    assert report.columns == ["user_no", "user_name", "reco", "business_name"]
    assert {r["reco"]["rating"] for r in report.collect()} == {5.0, 2.0, 1.0}
    ids = sorted(tuple(r) for r in enrich.recommendations_with_ids(recs, user_dict, business_dict).collect())
    assert ids[0] == ("u-a", 1, "b-y", 2.0) and ids[-1] == ("u-b ", 2, "b-x", 5.0)


def test_recommendations_for_requested_ids(spark, data_root):
    folder = f"{data_root}/sf0.001"
    every = queries.recommend_for_users(spark, folder).collect()
    status = {r["user_id"]: r["status"] for r in every}
    assert len({(r["user_id"], r["rank"]) for r in every}) == len(every)
    assert set(status) == {r["user_id"] for r in readers.scan_users(spark, table_path(folder, "users")).collect()}
    assert all((r["rank"] == 0) == (r["status"] != "recommended") == (r["score"] is None) for r in every)
    known = next(u for u, s in status.items() if s == "recommended")
    rest = next((u for u, s in status.items() if s == "untrained"), known)
    # The last two ids are made up for the test: one differs from a known id by a blank only.
    got = queries.recommend_for_users(spark, folder, [known, known, rest, None, known + " ", "nobody"]).collect()
    assert {r["user_id"]: r["status"] for r in got} == {
        known: "recommended", rest: status[rest], known + " ": "unknown", "nobody": "unknown"
    }
    served = sorted((r["rank"], -r["score"], r["business_id"]) for r in got if r["user_id"] == known)
    assert [r[0] for r in served] == [1, 2, 3] and served == sorted(served, key=lambda r: (r[1], r[0]))
    assert len({r[2] for r in served}) == 3
