"""End-to-end jobs: outputs, reruns that replace, and the fail policy."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ratingsrec.plans import jobs
from ratingsrec.plans.layout import table_path
from ratingsrec.sources.ingest import InvalidRecordsError


def _paths(folder):
    return table_path(folder, "reviews"), table_path(folder, "users"), table_path(folder, "businesses")


def test_recommend_job_rerun_replaces_outputs(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    first = jobs.recommend_job(spark, *_paths(folder), scratch)
    report = sorted((r["user_no"], r["rank"], r["business_no"]) for r in first.report.collect())
    second = jobs.recommend_job(spark, *_paths(folder), scratch)
    assert sorted((r["user_no"], r["rank"], r["business_no"]) for r in second.report.collect()) == report
    assert len(report) == 9 and {u for u, _, _ in report} == {0, 1, 2}
    assert spark.read.parquet(f"{scratch}/metrics").count() == 1
    assert spark.read.parquet(f"{scratch}/report").count() == 9
    texts = [p.name for p in Path(scratch).iterdir() if "text" in spark.read.parquet(str(p)).columns]
    assert texts == ["quarantine"]
    m = second.metrics.first()
    assert m["n_scored"] + m["n_dropped"] == m["n_test"]
    dictionary = spark.read.parquet(f"{scratch}/user_dictionary")
    assert dictionary.agg(F.min("user_no"), F.max("user_no"), F.count(F.lit(1))).first()[:] == (0, dictionary.count() - 1, dictionary.count())


def test_fail_policy_writes_nothing(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    with pytest.raises(InvalidRecordsError):
        jobs.recommend_job(spark, *_paths(folder), scratch, policy="fail")
    assert not list(Path(scratch).iterdir())
