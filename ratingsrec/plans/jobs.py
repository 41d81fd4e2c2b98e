"""The end-to-end recommendation jobs.

``recommend_job``
    validate, sample, encode, split 80/20, train ALS with fixed parameters,
    evaluate on the held-out rows, and report named top-3 recommendations.
``tuned_recommend_job``
    the same with a 70/30 split, a hold-out grid search over non-negative
    ALS, and a refit of the winner on all training rows.
``offset_recommend_job``
    on the current version of every review: user and business averages,
    factors fitted to what these leave over, errors against simpler
    predictions, and named top-3 recommendations for every trained user.

Every output is a table under ``out_dir`` and is replaced on a rerun, so a
job stopped half way and started again leaves the same result.  The sample,
the id dictionaries and the encoded rows are written once under ``out_dir``
and read back, which cuts the lineage: later stages read the small encoded
table instead of recomputing the sample and the joins, and a lost executor
costs a re-read, not a rerun.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingsrec.operators.enrich import named_recommendations
from ratingsrec.operators.metrics import EVALUATION_SCHEMA, evaluation_values
from ratingsrec.operators.offsets import fit_with_offsets, offset_errors
from ratingsrec.operators.scoring import score_pairs
from ratingsrec.operators.topk import top_k_items, user_subset
from ratingsrec.operators.training import FIXED_JOB_PARAMS, TUNED_JOB_GRID, factor_tables, fit_als, tune_als
from ratingsrec.plans.stages import JOB_SPLIT, SAMPLE_FRACTION, SEED, TUNED_JOB_SPLIT, Prepared
from ratingsrec.sources.ingest import split_valid, valid_reviews
from ratingsrec.sources.readers import read_reviews, scan_businesses, scan_users
from ratingsrec.sources.upsert import latest_per_key
from ratingsrec.sources.writers import materialize, write_and_read, write_table


# The tuned job's metrics row: the chosen point, then the evaluation columns.
TUNED_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("rank", T.IntegerType()),
        T.StructField("reg_param", T.DoubleType()),
        T.StructField("alpha", T.DoubleType()),
        *EVALUATION_SCHEMA.fields,
    ]
)


@dataclass
class JobResult:
    """Tables a job leaves behind, as read back from ``out_dir``."""

    report: DataFrame
    metrics: DataFrame
    user_dict: DataFrame
    business_dict: DataFrame
    train: DataFrame
    test: DataFrame
    user_factors: DataFrame
    item_factors: DataFrame
    tuning: DataFrame | None = None


def write_results(
    spark: SparkSession, report: DataFrame, metrics: DataFrame, report_path: str, metrics_path: str
) -> DataFrame:
    """Write the named report and the metrics row as tables; return the report as read back.

    Writing again to the same folders replaces their content.
    """
    write_table(metrics, metrics_path)
    return write_and_read(spark, report, report_path)


def _prepare_written(
    spark: SparkSession, reviews_path: str, out_dir: str, policy: str, fraction: float, seed: int
) -> Prepared:
    valid, quarantined = split_valid(read_reviews(spark, reviews_path), policy)
    write_table(quarantined, f"{out_dir}/quarantine")
    return Prepared(valid, fraction, seed, out_dir)


def _report(
    spark: SparkSession,
    prepared: Prepared,
    train: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    users_path: str,
    businesses_path: str,
    users: Iterable[int] | DataFrame | None,
    k: int,
) -> DataFrame:
    subset = user_subset(train, users)
    recs = top_k_items(user_factors.join(subset.withColumnRenamed("user_no", "id"), "id", "left_semi"), item_factors, k)
    recs = materialize(recs, "recommendations")
    return named_recommendations(
        recs,
        prepared.user_dict,
        prepared.business_dict,
        scan_users(spark, users_path),
        scan_businesses(spark, businesses_path),
    )


def _evaluate(spark: SparkSession, train: DataFrame, test: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> dict:
    marked = score_pairs(test, user_factors, item_factors, cold="nan")
    return evaluation_values(train, marked)


def recommend_job(
    spark: SparkSession,
    reviews_path: str,
    users_path: str,
    businesses_path: str,
    out_dir: str,
    users: Iterable[int] | DataFrame | None = None,
    policy: str = "drop",
    fraction: float = SAMPLE_FRACTION,
    train_fraction: float = JOB_SPLIT,
    seed: int = SEED,
    k: int = 3,
    als_params: dict | None = None,
) -> JobResult:
    """Run the fixed-parameter job; see the module docstring."""
    prepared = _prepare_written(spark, reviews_path, out_dir, policy, fraction, seed)
    train, test = prepared.split(train_fraction, seed)
    params = dict(FIXED_JOB_PARAMS, seed=seed)
    params.update(als_params or {})
    model = fit_als(train, **params)
    uf, itf = factor_tables(model)
    values = _evaluate(spark, train, test, uf, itf)
    metrics = spark.createDataFrame([tuple(values[f.name] for f in EVALUATION_SCHEMA.fields)], EVALUATION_SCHEMA)
    report = _report(spark, prepared, train, uf, itf, users_path, businesses_path, users, k)
    report = write_results(spark, report, metrics, f"{out_dir}/report", f"{out_dir}/metrics")
    metrics = spark.read.schema(EVALUATION_SCHEMA).parquet(f"{out_dir}/metrics")
    return JobResult(report, metrics, prepared.user_dict, prepared.business_dict, train, test, uf, itf)


def tuned_recommend_job(
    spark: SparkSession,
    reviews_path: str,
    users_path: str,
    businesses_path: str,
    out_dir: str,
    users: Iterable[int] | DataFrame | None = None,
    policy: str = "drop",
    fraction: float = SAMPLE_FRACTION,
    train_fraction: float = TUNED_JOB_SPLIT,
    seed: int = SEED,
    k: int = 3,
    grid: dict[str, list] = TUNED_JOB_GRID,
    parallelism: int = 4,
    als_params: dict | None = None,
) -> JobResult:
    """Run the tuned job; see the module docstring.  ``als_params`` are fixed settings, such as the block counts."""
    prepared = _prepare_written(spark, reviews_path, out_dir, policy, fraction, seed)
    train, test = prepared.split(train_fraction, seed)
    model, tuning = tune_als(
        spark, train, grid, seed=seed, nonnegative=True, parallelism=parallelism, **(als_params or {})
    )
    tuning = write_and_read(spark, tuning, f"{out_dir}/tuning")
    uf, itf = factor_tables(model)
    chosen = tuning.where(F.col("chosen")).first()
    values = _evaluate(spark, train, test, uf, itf)
    row = {"rank": chosen["rank"], "reg_param": chosen["reg_param"], "alpha": chosen["alpha"], **values}
    schema = TUNED_METRICS_SCHEMA
    metrics = spark.createDataFrame([tuple(row[f.name] for f in schema.fields)], schema)
    report = _report(spark, prepared, train, uf, itf, users_path, businesses_path, users, k)
    report = write_results(spark, report, metrics, f"{out_dir}/report", f"{out_dir}/metrics")
    metrics = spark.read.schema(schema).parquet(f"{out_dir}/metrics")
    return JobResult(report, metrics, prepared.user_dict, prepared.business_dict, train, test, uf, itf, tuning)


def offset_recommend_job(
    spark: SparkSession,
    reviews_path: str,
    users_path: str,
    businesses_path: str,
    out_dir: str,
    train_fraction: float = JOB_SPLIT,
    seed: int = SEED,
    k: int = 3,
    als_params: dict | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(report, metrics) of the model with offsets, as read back from ``out_dir``; scores are predicted stars."""
    records = valid_reviews(read_reviews(spark, reviews_path))
    current = latest_per_key(records.select("review_id", "ingested_at", "user_id", "business_id", "stars"))
    prepared = Prepared(current, 1.0, seed, out_dir)
    train, test = prepared.split(train_fraction, seed)
    user_vectors, business_vectors = fit_with_offsets(train, seed=seed, **(als_params or {}))
    metrics = offset_errors(train, test, user_vectors, business_vectors)
    recs = materialize(top_k_items(user_vectors, business_vectors, k), "recommendations")
    users, businesses = scan_users(spark, users_path), scan_businesses(spark, businesses_path)
    named = named_recommendations(recs, prepared.user_dict, prepared.business_dict, users, businesses)
    report = write_results(spark, named, metrics, f"{out_dir}/report", f"{out_dir}/metrics")
    return report, spark.read.schema(metrics.schema).parquet(f"{out_dir}/metrics")
