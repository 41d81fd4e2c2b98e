"""Predictions from averages: a mean, and how far each item and each user lies from it.

Offsets are shrunken sums, so an id with few ratings stays near the mean.  What they leave over is what a factor model should
explain.  Offsets and factors then join into one pair of vectors whose product is the predicted rating, so everything that
scores or ranks by factor vectors works on them unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsrec.functions.columns import dot
from ratingsrec.operators.encoding import lookup_by_index
from ratingsrec.operators.training import factor_tables, fit_als
from ratingsrec.sources.writers import materialize

#: Ratings at the mean that every id has besides its own.
SHRINK = 5
#: Fitting what offsets leave over takes more regularisation than fitting stars: most of it is chance.
RESIDUAL_PARAMS = {"rank": 3, "reg_param": 0.5, "max_iter": 5, "seed": 42}


def _offset(rows: DataFrame, col: str, rest, shrink: float) -> DataFrame:
    return rows.groupBy(col).agg((F.sum(rest) / (F.count("*") + shrink)).alias(f"{col}_offset"))


def rating_offsets(train: DataFrame, shrink: float = SHRINK) -> tuple[float, DataFrame, DataFrame]:
    """(mean, user offsets, business offsets) of ``train`` (user_no, business_no, stars).

    A business's offset is over the mean; a user's is over the mean and the offsets of the businesses they rated.
    """
    mean = train.agg(F.avg("stars")).first()[0]
    businesses = materialize(_offset(train, "business_no", F.col("stars") - mean, shrink), "business_offsets")
    known = lookup_by_index(train.select("user_no", "business_no", "stars"), businesses, "business_no")
    users = _offset(known, "user_no", F.col("stars") - mean - F.col("business_no_offset"), shrink)
    return mean, materialize(users, "user_offsets"), businesses


def fit_with_offsets(train: DataFrame, shrink: float = SHRINK, **params) -> tuple[DataFrame, DataFrame]:
    """(user vectors, business vectors), each (id, features): their dot product is the predicted rating.

    The last two entries are (1, mean + user offset) and (business offset, 1), the others are the factors fitted to what
    these leave over.  ``params`` are settings of the fit.
    """
    mean, users, businesses = rating_offsets(train, shrink)
    known = lookup_by_index(lookup_by_index(train.select("user_no", "business_no", "stars"), users, "user_no"), businesses, "business_no")
    rest = F.col("stars") - mean - F.col("user_no_offset") - F.col("business_no_offset")
    model = fit_als(known.withColumn("rest", rest), **{**RESIDUAL_PARAMS, **params, "rating_col": "rest"})
    user_factors, business_factors = factor_tables(model)
    one = F.lit(1.0)

    def joined(factors: DataFrame, offsets: DataFrame, col: str, last: list) -> DataFrame:
        doubles = F.transform("features", lambda x: x.cast("double"))
        return factors.join(offsets.withColumnRenamed(col, "id"), "id").select("id", F.concat(doubles, F.array(*last)).alias("features"))

    return (
        materialize(joined(user_factors, users, "user_no", [one, mean + F.col("user_no_offset")]), "user_vectors"),
        materialize(joined(business_factors, businesses, "business_no", [F.col("business_no_offset"), one]), "business_vectors"),
    )


def offset_errors(train: DataFrame, test: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """One row of counts and root mean squared errors, of the mean, the offsets and the whole model.

    ``users`` and ``businesses`` are those of ``fit_with_offsets``.  Test ratings count if both ids have a vector.
    """
    side = lambda vectors, col, name: vectors.select(F.col("id").alias(col), F.col("features").alias(name))
    columns = ("user_no", "business_no", "stars")
    rows = train.select(*columns, F.lit(True).alias("own")).unionByName(test.select(*columns, F.lit(False).alias("own")))
    known = lookup_by_index(lookup_by_index(rows, side(users, "user_no", "x"), "user_no"), side(businesses, "business_no", "y"), "business_no")
    offsets = dot(F.slice("x", -2, 2), F.slice("y", -2, 2))
    mean = train.agg(F.avg("stars")).first()[0]
    rmse = lambda guess, own: F.sqrt(F.avg(F.when(F.col("own") == own, F.pow(F.col("stars") - guess, 2))))
    return known.agg(
        F.lit(train.count()).alias("n_train"),
        F.lit(test.count()).alias("n_test"),
        F.count_if(~F.col("own")).alias("n_scored"),
        rmse(F.lit(mean), False).alias("mean_rmse"),
        rmse(offsets, False).alias("offset_rmse"),
        rmse(dot("x", "y"), False).alias("model_rmse"),
        rmse(offsets, True).alias("offset_train_rmse"),
        rmse(dot("x", "y"), True).alias("model_train_rmse"),
    )
