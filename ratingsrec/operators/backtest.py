"""Tests a factor model as it would have been used: train on the past, predict the next year.

Ids are numbered by the year they first occur in, so a year's training data, its indices and with them the fitted model stay
the same whatever later years bring.  The means that the model is compared with come from one pass over the ratings: sums
for each business and year, added up over the years before.  Only the model itself reads the past anew for every year.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingsrec.operators.encoding import global_position, lookup_index
from ratingsrec.operators.scoring import score_pairs
from ratingsrec.operators.training import FIXED_JOB_PARAMS, factor_tables, fit_als
from ratingsrec.sources.writers import materialize


def _numbered(ratings: DataFrame, key: str, index_col: str) -> DataFrame:
    """``ratings`` with a dense index instead of ``key``, by the year it first occurs in."""
    firsts = ratings.groupBy(key).agg(F.min("year").alias("since"))
    order = [F.col("since").asc(), F.col(key).asc()]
    numbers = global_position(firsts, order, index_col).withColumn(index_col, F.col(index_col).cast("int"))
    return lookup_index(ratings, numbers, key, index_col).drop(key)


def yearly_errors(encoded: DataFrame) -> DataFrame:
    """(year, n_train, n_test, n_scored, mean_rmse, business_rmse) for every year but the first.

    ``encoded`` holds user_no, business_no, stars and year, with users numbered by their first year.  A squared error is a
    sum over counts, stars and squared stars, so each business needs only these for each year.
    """
    before = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    newest = encoded.groupBy("year").agg(F.max("user_no").alias("newest"))  # a row for each year
    newest = newest.select("year", F.coalesce(F.max("newest").over(before), F.lit(-1)).alias("newest"))
    stars = F.when(F.col("user_no") <= F.col("newest"), F.col("stars"))  # of users that an earlier year knows
    sums = encoded.join(F.broadcast(newest), "year").groupBy("year", "business_no").agg(
        F.count("*").alias("n"), F.sum("stars").alias("s"),
        F.count(stars).alias("kn"), F.coalesce(F.sum(stars), F.lit(0.0)).alias("ks"), F.coalesce(F.sum(stars * stars), F.lit(0.0)).alias("kss"),
    )
    totals = sums.groupBy("year").agg(F.sum("n").alias("n_test"), F.sum("s").alias("s"))
    totals = totals.select("year", "n_test", F.sum("n_test").over(before).alias("n_train"), F.sum("s").over(before).alias("past")).where("n_train > 0")
    own = Window.partitionBy("business_no").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    scored = sums.withColumn("mean", F.sum("s").over(own) / F.sum("n").over(own)).where("mean is not null and kn > 0")
    squares = scored.groupBy("year").agg(
        F.sum("kn").alias("n_scored"), F.sum("ks").alias("ks"), F.sum("kss").alias("kss"),
        F.sum(F.col("kss") - 2 * F.col("mean") * F.col("ks") + F.col("kn") * F.col("mean") * F.col("mean")).alias("by_business"),
    )
    mean = F.col("past") / F.col("n_train")
    by_mean = F.col("kss") - 2 * mean * F.col("ks") + F.col("n_scored") * mean * mean
    rmse = lambda total: F.sqrt(F.greatest(total, F.lit(0.0)) / F.col("n_scored"))
    return totals.join(squares, "year", "left").select(
        "year", "n_train", "n_test", F.coalesce("n_scored", F.lit(0)).alias("n_scored"),
        rmse(by_mean).alias("mean_rmse"), rmse(F.col("by_business")).alias("business_rmse"),
    )


def yearly_backtest(ratings: DataFrame, parallelism: int = 4, **params) -> DataFrame:
    """``yearly_errors`` with ``factor_rmse``, the error of a factor model fitted to all earlier years.

    ``ratings`` holds (user_id, business_id, stars, year).  Errors are null for a year in which no rating has both ids known.
    ``params`` are settings of the fit; ``parallelism`` models are fitted at a time.
    """
    spark = ratings.sparkSession
    encoded = materialize(_numbered(_numbered(ratings, "user_id", "user_no"), "business_id", "business_no"), "encoded")
    errors = materialize(yearly_errors(encoded), "yearly_errors")
    years = [r.year for r in errors.where("n_scored > 0").select("year").collect()]  # a few dozen at most

    def factor_error(year: int) -> tuple[int, float]:
        users, businesses = factor_tables(fit_als(encoded.where(F.col("year") < year), **{**FIXED_JOB_PARAMS, **params}))
        scored = score_pairs(encoded.where(F.col("year") == year), users, businesses)
        return year, scored.agg(F.sqrt(F.avg(F.pow(F.col("stars") - F.col("prediction"), 2)))).first()[0]

    with ThreadPool(parallelism) as pool:
        found = spark.createDataFrame(pool.map(factor_error, years), "year int, factor_rmse double")
    return errors.join(F.broadcast(found), "year", "left")
