"""Plan shape: pruned scans, pushed filters, no Python in the hot path, no single-task sort."""

from __future__ import annotations

from ratingsrec.operators.encoding import BROADCAST_ROWS, build_dictionary, lookup_index
from ratingsrec.plans import queries as q
from ratingsrec.plans.stages import prepare


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sample_scan_is_pruned_and_filtered(spark, data_root):
    plan = _plan(q.sample_reviews(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(business_id), IsNotNull(stars)]" in plan
    assert "text" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_encoding_stays_in_the_jvm_and_scans_once(spark, data_root):
    prepared = prepare(spark, f"{data_root}/sf0.001")
    for limit in (0, BROADCAST_ROWS):
        with_user = lookup_index(prepared.sampled, prepared.user_dict, "user_id", "user_no", broadcast_limit=limit)
        encoded = lookup_index(with_user, prepared.business_dict, "business_id", "business_no", broadcast_limit=limit)
        plan = _plan(encoded)
        assert "Python" not in plan and "ArrowEval" not in plan
        assert plan.count("/sampled]") == 1


def test_dictionary_numbering_avoids_a_single_partition(spark):
    df = spark.range(0, 2000).selectExpr("cast(id % 97 as string) as user_id")
    dictionary = build_dictionary(df, "user_id", "user_no")
    plan = _plan(dictionary)
    assert "SinglePartition" not in plan and "Window" not in plan


PLAN_QUERIES = [
    "encode_ratings",
    "split_reviews",
    "drop_cold_start",
    "user_subset",
    "distinct_name_pairs",
    "apply_dictionaries",
    "cold_start_counts",
    "als_score",
    "als_top_k",
    "entry_top_reviewer_recommendations",
]


def test_no_cross_join_and_no_row_at_a_time_python(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for name in PLAN_QUERIES:
        plan = _plan(getattr(q, name)(spark, folder))
        for marker in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
            assert marker not in plan, (name, marker)
