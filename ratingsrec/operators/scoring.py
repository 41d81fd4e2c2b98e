"""Scoring rating pairs with a factor model.

A factor model is two tables of ``(id INT, features ARRAY<FLOAT>)``: one for
users, one for businesses, as ``ALSModel.userFactors`` and ``itemFactors``
hold them.  The score of a pair is the plain dot product, unclipped.  Ids are
dense frequency-ordered indices, so both factor joins use ``lookup_by_index``:
a broadcast for a factor table of checked small size, else a sliced join in
which a dominant business never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsrec.functions.columns import dot
from ratingsrec.operators.encoding import BROADCAST_ROWS, lookup_by_index


def _side(factors: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    return factors.select(F.col("id").cast("int").alias(id_col), F.col("features").alias(vec_col))


def score_pairs(
    pairs: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    user_col: str = "user_no",
    item_col: str = "business_no",
    prediction_col: str = "prediction",
    cold: str = "drop",
    slices: int | None = None,
    broadcast_limit: int = BROADCAST_ROWS,
) -> DataFrame:
    """Add ``prediction`` = user vector . item vector to every pair.

    ``cold='drop'`` removes pairs whose user or item has no vector;
    ``cold='nan'`` keeps them with a NaN prediction.
    """
    if cold not in ("drop", "nan"):
        raise ValueError("cold must be 'drop' or 'nan'")
    how = "inner" if cold == "drop" else "left"
    with_user = lookup_by_index(pairs, _side(user_factors, user_col, "_x"), user_col, how, slices, broadcast_limit)
    with_both = lookup_by_index(with_user, _side(item_factors, item_col, "_y"), item_col, how, slices, broadcast_limit)
    score = dot("_x", "_y").cast("float")
    if cold == "nan":
        score = F.when(F.col("_x").isNotNull() & F.col("_y").isNotNull(), score).otherwise(F.lit(float("nan")).cast("float"))
    return with_both.withColumn(prediction_col, score).drop("_x", "_y")


def drop_cold_start(
    test: DataFrame, train: DataFrame, user_col: str = "user_no", item_col: str = "business_no"
) -> DataFrame:
    """Keep the test rows whose user and item both occur in ``train``.

    Each trained id occurs once in its lookup table, so no row is repeated,
    and the lookups split the rows of an id that dominates.
    """
    known = lookup_by_index(test, train.select(user_col).distinct(), user_col)
    return lookup_by_index(known, train.select(item_col).distinct(), item_col)
