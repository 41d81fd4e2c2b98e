"""Training and tuning of factor models.

``fit_als`` wraps MLlib's explicit ALS, which minimises
sum (r - x.y)^2 + regParam * (sum n_u |x_u|^2 + sum n_i |y_i|^2) without bias
terms, solving the users last.  The block counts, the partitioning of the
factor problem across the cluster, follow from the numbers of ratings and ids
unless they are given.  ``tune_als`` searches a parameter grid on rows held out
by a hash, so a rerun chooses the same point.

``fixed_start_als`` runs the same alternating normal-equation updates from a
given starting point as plain Spark jobs: each half round is one join of the
ratings to the fixed side's vectors and one aggregate of the normal
equations per id (partial sums map-side, so a dominant id costs one partial
sum per task), followed by a Cholesky solve of each small k x k system written as column
expressions, so the whole loop runs in the JVM.  Its result is fully
determined by the start and the ratings.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingsrec.operators.encoding import lookup_by_index
from ratingsrec.operators.sampling import split_by_key
from ratingsrec.session import ensure_checkpoint_dir
from ratingsrec.sources.writers import materialize

# Settings of the fixed-parameter job: rank 3, almost no regularisation and a
# single iteration.
FIXED_JOB_PARAMS = {"rank": 3, "reg_param": 0.01, "max_iter": 1, "alpha": 1.0, "nonnegative": False}

# Grid of the tuned job, in grid order: rank x regParam x alpha x maxIter.
TUNED_JOB_GRID = {"rank": [1, 2], "reg_param": [0.01, 0.02], "alpha": [1.0, 2.0], "max_iter": [1]}

# Better defaults for real use: MLlib's ten iterations and regParam 0.1.
DEFAULT_PARAMS = {"rank": 10, "reg_param": 0.1, "max_iter": 10, "alpha": 1.0, "nonnegative": False}


def make_als(
    rank: int = 10,
    reg_param: float = 0.1,
    max_iter: int = 10,
    alpha: float = 1.0,
    nonnegative: bool = False,
    seed: int = 42,
    user_col: str = "user_no",
    item_col: str = "business_no",
    rating_col: str = "stars",
    prediction_col: str = "prediction",
    num_user_blocks: int = 10,
    num_item_blocks: int = 10,
    cold_start: str = "drop",
) -> ALS:
    """An explicit-feedback ALS estimator with every setting spelled out."""
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        alpha=alpha,
        nonnegative=nonnegative,
        implicitPrefs=False,
        seed=seed,
        userCol=user_col,
        itemCol=item_col,
        ratingCol=rating_col,
        numUserBlocks=num_user_blocks,
        numItemBlocks=num_item_blocks,
        coldStartStrategy=cold_start,
    )
    return als.setPredictionCol(prediction_col)


# The fewest blocks, and what one block may hold: it keeps its ratings in arrays on one executor's heap.
LEAST_BLOCKS = 10
BLOCK_RATINGS = 20_000_000
BLOCK_IDS = 5_000_000


def block_counts(ratings: int, users: int, items: int) -> dict[str, int]:
    """Block counts for so many ratings and ids.  A block of one side holds all ratings of its ids."""
    blocks = lambda ids: max(LEAST_BLOCKS, -(-ratings // BLOCK_RATINGS), -(-ids // BLOCK_IDS))
    return {"num_user_blocks": blocks(users), "num_item_blocks": blocks(items)}


def sized_als(train: DataFrame, **params) -> ALS:
    """The estimator of ``make_als`` with block counts for ``train``, whose ids are dense indices, unless ``params`` give them."""
    ids = [params.get("user_col", "user_no"), params.get("item_col", "business_no")]
    ratings, *last = train.agg(F.count("*"), *map(F.max, ids)).first()
    if not ratings:
        raise ValueError("cannot train a factor model on an empty training set")
    ensure_checkpoint_dir(train.sparkSession)
    return make_als(**{**block_counts(ratings, *(int(n or 0) + 1 for n in last)), **params})


def fit_als(train: DataFrame, **params) -> ALSModel:
    """Fit explicit ALS on ``train``; ``params`` are those of ``make_als``."""
    return sized_als(train, **params).fit(train)


def factor_tables(model: ALSModel | PipelineModel) -> tuple[DataFrame, DataFrame]:
    """(user_factors, item_factors), each ``(id INT, features ARRAY<FLOAT>)``."""
    if isinstance(model, PipelineModel):
        model = model.stages[-1]
    return model.userFactors, model.itemFactors


def factors_long(user_factors: DataFrame, item_factors: DataFrame, item_side: str = "business") -> DataFrame:
    """Both factor tables as one: (side, id, features)."""
    u = user_factors.select(F.lit("user").alias("side"), F.col("id").cast("int").alias("id"), "features")
    i = item_factors.select(F.lit(item_side).alias("side"), F.col("id").cast("int").alias("id"), "features")
    return u.unionByName(i)


def grid_points(grid: dict[str, list] = TUNED_JOB_GRID) -> list[dict]:
    """The grid as a list of points; the last parameter varies fastest."""
    names = list(grid)
    return [dict(zip(names, values)) for values in itertools.product(*(grid[n] for n in names))]


# Keeps the tuning hold-out independent of the sample and of the train/test split.
TUNING_TAG = "tuning"

TUNING_SCHEMA = T.StructType(
    [
        T.StructField("point", T.IntegerType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("reg_param", T.DoubleType()),
        T.StructField("alpha", T.DoubleType()),
        T.StructField("max_iter", T.IntegerType()),
        T.StructField("validation_rmse", T.DoubleType()),
        T.StructField("chosen", T.BooleanType()),
    ]
)


def tune_als(
    spark: SparkSession,
    train: DataFrame,
    grid: dict[str, list] = TUNED_JOB_GRID,
    train_ratio: float = 0.75,
    seed: int = 42,
    nonnegative: bool = True,
    parallelism: int = 4,
    key: str | Sequence[str] | None = None,
    **als_params,
) -> tuple[ALSModel, DataFrame]:
    """Hold-out search: fit every grid point on ``train_ratio`` of ``train``, score the rest.

    Returns the best model refitted on all of ``train`` and one row per point
    with its validation RMSE; ``chosen`` marks the lowest RMSE, the earliest
    point on ties.  Rows are held out by a hash of ``key`` (by default the
    review id, or all columns without one), so file splits and row order do
    not change the result.  ``alpha`` only enters implicit-feedback ALS, so
    points that differ only in ``alpha`` are one model: it is fitted once and
    its RMSE reported for each.
    """
    if train.isEmpty():
        raise ValueError("cannot tune on an empty training set")
    key = key or ("review_id" if "review_id" in train.columns else train.columns)
    fitted, held_out = (materialize(part, "tuning") for part in split_by_key(train, train_ratio, seed, key, TUNING_TAG))
    params = dict(als_params, nonnegative=nonnegative, seed=seed)
    als = make_als(**params)
    evaluator = RegressionEvaluator(metricName="rmse", labelCol=als.getRatingCol(), predictionCol=als.getPredictionCol())

    def validate(point: tuple) -> float:
        return float(evaluator.evaluate(fit_als(fitted, **params, **dict(point)).transform(held_out)))

    points = grid_points(grid)
    effective = [tuple((n, v) for n, v in p.items() if n != "alpha") for p in points]
    distinct = list(dict.fromkeys(effective))
    with ThreadPool(parallelism) as pool:
        by_model = dict(zip(distinct, pool.map(validate, distinct)))
    metrics = [by_model[e] for e in effective]
    best = int(np.argmin(metrics))
    rows = [
        (i, int(p["rank"]), float(p["reg_param"]), float(p["alpha"]), int(p["max_iter"]), metrics[i], i == best)
        for i, p in enumerate(points)
    ]
    return fit_als(train, **params, **dict(effective[best])), spark.createDataFrame(rows, TUNING_SCHEMA)


def fit_chain(train: DataFrame, **params) -> PipelineModel:
    """Fit ALS as the only stage of a pipeline; indexing stays outside the chain."""
    return Pipeline(stages=[sized_als(train, **params)]).fit(train)


def _cholesky_solve(df: DataFrame, rank: int, reg_param: float) -> DataFrame:
    """Solve (A + reg_param * m * I) w = b per row with a Cholesky factorisation.

    ``A`` arrives as its upper triangle in columns ``_a{i}_{j}``, ``b`` as
    ``_b{i}`` and ``m`` as ``_m``.  Each factor entry, forward and back
    substitution step becomes its own column, so the expressions stay linear
    in size and run in generated JVM code; no row leaves the JVM.
    """
    def a(i: int, j: int):
        lo, hi = min(i, j), max(i, j)
        base = F.col(f"_a{lo}_{hi}")
        return base + F.lit(reg_param) * F.col("_m") if i == j else base

    out = df
    for j in range(rank):
        diag = a(j, j)
        for p in range(j):
            diag = diag - F.col(f"_l{j}_{p}") * F.col(f"_l{j}_{p}")
        out = out.withColumn(f"_l{j}_{j}", F.sqrt(diag))
        for i in range(j + 1, rank):
            v = a(i, j)
            for p in range(j):
                v = v - F.col(f"_l{i}_{p}") * F.col(f"_l{j}_{p}")
            out = out.withColumn(f"_l{i}_{j}", v / F.col(f"_l{j}_{j}"))
    for i in range(rank):
        v = F.col(f"_b{i}")
        for p in range(i):
            v = v - F.col(f"_l{i}_{p}") * F.col(f"_y{p}")
        out = out.withColumn(f"_y{i}", v / F.col(f"_l{i}_{i}"))
    for i in reversed(range(rank)):
        v = F.col(f"_y{i}")
        for p in range(i + 1, rank):
            v = v - F.col(f"_l{p}_{i}") * F.col(f"_x{p}")
        out = out.withColumn(f"_x{i}", v / F.col(f"_l{i}_{i}"))
    return out.select(F.array(*[F.col(f"_x{i}") for i in range(rank)]).alias("features"), *df.columns)


def solve_side(
    ratings: DataFrame,
    fixed: DataFrame,
    fixed_col: str,
    solve_col: str,
    rating_col: str = "stars",
    reg_param: float = 0.1,
    rank: int | None = None,
    count_col: str | None = None,
) -> DataFrame:
    """New vectors for ``solve_col`` ids given ``fixed`` vectors: (id, n, features ARRAY<DOUBLE>).

    Each id solves (sum v v^T + reg_param * n * I) w = sum r v over its n
    ratings (repeats count), with v the fixed side's vectors.  A row stands
    for one rating, or for ``count_col`` ratings whose sum is ``rating_col``.
    """
    if rank is None:
        rank = int(fixed.select(F.size("features")).first()[0])
    vecs = fixed.select(F.col("id").cast("int").alias(fixed_col), F.col("features").alias("_v"))
    count = F.lit(1).cast("bigint") if count_col is None else F.col(count_col)
    rows = lookup_by_index(ratings.select(fixed_col, solve_col, rating_col, count.alias("_n")), vecs, fixed_col, "inner")
    v = [F.get(F.col("_v"), i).cast("double") for i in range(rank)]
    sums = [F.sum(F.col("_n") * v[i] * v[j]).alias(f"_a{i}_{j}") for i in range(rank) for j in range(i, rank)]
    sums += [F.sum(F.col(rating_col) * v[i]).alias(f"_b{i}") for i in range(rank)]
    agg = rows.groupBy(solve_col).agg(F.sum("_n").alias("n"), F.sum("_n").cast("double").alias("_m"), *sums)
    solved = _cholesky_solve(agg, rank, reg_param)
    return solved.select(F.col(solve_col).alias("id"), "n", "features")


def fixed_start_als(
    ratings: DataFrame,
    user_start: DataFrame,
    rounds: int = 10,
    reg_param: float = 0.1,
    user_col: str = "user_no",
    item_col: str = "business_no",
    rating_col: str = "stars",
) -> tuple[DataFrame, DataFrame]:
    """Alternate item and user solves ``rounds`` times from ``user_start`` vectors.

    Each round first solves every item from the current user vectors, then
    every user from the new item vectors.  Each half round is written once as
    a table in the shared checkpoint folder, which keeps the lineage one
    round deep.
    """
    rank = int(user_start.select(F.size("features")).first()[0])
    ratings = materialize(ratings.select(user_col, item_col, rating_col), "ratings")
    users = user_start.select(F.col("id").cast("int"), F.transform("features", lambda e: e.cast("double")).alias("features"))
    items = None
    for _ in range(rounds):
        items = materialize(solve_side(ratings, users, user_col, item_col, rating_col, reg_param, rank).drop("n"), "item_factors")
        users = materialize(solve_side(ratings, items, item_col, user_col, rating_col, reg_param, rank).drop("n"), "user_factors")
    if items is None:
        raise ValueError("rounds must be at least 1")
    return users, items
