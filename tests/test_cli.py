"""The command line runs a job end to end."""

from __future__ import annotations

from ratingsrec.plans import cli
from ratingsrec.plans.layout import table_path
from ratingsrec.session import recommended_conf


def test_cli_runs_the_fixed_job(spark, data_root, scratch):
    before = {k: spark.conf.get(k, None) for k in recommended_conf()}
    folder = f"{data_root}/sf0.001"
    try:
        result = cli.main(
            [
                "recommend",
                "--reviews", table_path(folder, "reviews"),
                "--users", table_path(folder, "users"),
                "--businesses", table_path(folder, "businesses"),
                "--out", scratch,
                "--for-users", "0,2",
            ]
        )
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert sorted({r["user_no"] for r in result.report.collect()}) == [0, 2]
    assert spark.read.parquet(f"{scratch}/report").count() == 6
