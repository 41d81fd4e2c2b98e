"""Command line for the two jobs, for use with spark-submit.

    spark-submit --py-files ratingsrec.zip ratingsrec/plans/cli.py recommend \\
        --reviews s3://bucket/reviews.parquet --users s3://bucket/users.parquet \\
        --businesses s3://bucket/businesses.parquet --out s3://bucket/run-1

``tuned`` runs the tuned job instead.  The session comes from
``SparkSession.builder.getOrCreate()``, so settings given to spark-submit
apply; the recommended settings fill in only what is not set.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ratingsrec.plans import jobs
from ratingsrec.session import recommended_conf


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ratingsrec", description="Train, evaluate and recommend from review tables.")
    parser.add_argument("job", choices=["recommend", "tuned"], help="fixed-parameter job or tuned job")
    parser.add_argument("--reviews", required=True, help="reviews table (Parquet or JSON Lines)")
    parser.add_argument("--users", required=True, help="users table")
    parser.add_argument("--businesses", required=True, help="businesses table")
    parser.add_argument("--out", required=True, help="folder for all output tables (replaced on a rerun)")
    parser.add_argument("--policy", choices=["drop", "fail"], default="drop", help="what to do with invalid reviews")
    parser.add_argument("--for-users", default=None, help="comma-separated user_no values to recommend for")
    parser.add_argument("--k", type=int, default=3, help="recommendations per user")
    parser.add_argument("--seed", type=int, default=42, help="seed of the sample, split and model")
    parser.add_argument("--user-blocks", type=int, default=10, help="user blocks of the training; about one per core")
    parser.add_argument("--item-blocks", type=int, default=10, help="business blocks of the training")
    return parser


def _session() -> SparkSession:
    spark = SparkSession.builder.getOrCreate()
    for key, value in recommended_conf().items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def main(argv: list[str] | None = None) -> jobs.JobResult:
    """Run the chosen job and print its report and metrics."""
    args = _parser().parse_args(argv)
    spark = _session()
    users = [int(u) for u in args.for_users.split(",")] if args.for_users else None
    run = jobs.recommend_job if args.job == "recommend" else jobs.tuned_recommend_job
    result = run(
        spark, args.reviews, args.users, args.businesses, args.out, users=users, policy=args.policy, seed=args.seed, k=args.k,
        als_params={"num_user_blocks": args.user_blocks, "num_item_blocks": args.item_blocks},
    )
    result.metrics.show(truncate=False)
    result.report.orderBy("user_no", "rank").show(truncate=False)
    return result


if __name__ == "__main__":
    main(sys.argv[1:])
