"""Evaluation of predictions: RMSE and ranking metrics.

Inputs are prediction rows ``(user, item, stars, prediction)``.  For ranking,
repeated rows of one (user, item) pair collapse to one *scored pair*, which
is relevant when any of its rows has stars above the threshold.

Two ranking modes exist:

``ranked``
    L is the user's top k scored items by prediction (ties by item id), G the
    user's relevant items.  This is what the metric is meant to measure.
``legacy``
    A compatibility mode with the two lists swapped: L is the relevant items
    in id order and G the user's first k scored items in id order, so scores
    play no part.

Average precision is the sum, over positions i with L[i] in G, of (hits in
L[1..i]) / i, divided by |G|.
Precision at k is (hits in L[1..k]) / k, keeping the divisor k for short
lists.  Users without a relevant item take no part.

The per-user metrics never collect a user's whole history: ranked mode needs
only the relevance flags of the user's top k pairs (a per-user top-k that
Spark limits map-side) and the count of relevant pairs (a partial
aggregate).  In legacy mode L is sorted by id and G holds the k smallest
scored ids; every relevant id below max(G) is itself in G, so the hits of L
are exactly its first h = |relevant among G| entries, each adding 1 to the
sum.  Hence AP = h / |G| and P@k = min(h, k) / k, again from k rows per user.
The list-shaped outputs (``relevant_sets``, ``predicted_lists``) are offered
for inspection; their size is the user's history by definition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingsrec.operators.encoding import global_position, lookup_by_index
from ratingsrec.sources.writers import materialize

RELEVANCE_THRESHOLD = 2.0


def _count(c: str = "*") -> Column:
    return F.count(F.lit(1)) if c == "*" else F.count(c)


def rmse_summary(marked: DataFrame, label_col: str = "stars", prediction_col: str = "prediction") -> DataFrame:
    """One row (rmse, n_scored, n_dropped) from test rows scored with NaN for cold ids.

    One pass: rows with a NaN prediction count as dropped, the others enter
    the RMSE (repeats count).  rmse is null when nothing was scored.
    """
    scored = ~F.isnan(F.col(prediction_col))
    err = F.when(scored, F.pow(F.col(label_col) - F.col(prediction_col).cast("double"), 2))
    return marked.agg(
        F.sqrt(F.avg(err)).alias("rmse"),
        F.count(F.when(scored, F.lit(1))).cast("bigint").alias("n_scored"),
        F.count(F.when(~scored, F.lit(1))).cast("bigint").alias("n_dropped"),
    )


def rmse_of(predictions: DataFrame, label_col: str = "stars", prediction_col: str = "prediction") -> DataFrame:
    """One row (rmse, n) over prediction rows; rmse is null for no rows."""
    err = F.pow(F.col(label_col) - F.col(prediction_col).cast("double"), 2)
    return predictions.agg(F.sqrt(F.avg(err)).alias("rmse"), _count().cast("bigint").alias("n"))


def scored_pairs(
    predictions: DataFrame,
    user_col: str = "user_no",
    item_col: str = "business_no",
    threshold: float = RELEVANCE_THRESHOLD,
) -> DataFrame:
    """One row per scored (user, item): its prediction and a 0/1 ``relevant`` flag."""
    return predictions.groupBy(user_col, item_col).agg(
        F.max("prediction").alias("prediction"),
        F.max((F.col("stars") > F.lit(threshold)).cast("int")).alias("relevant"),
    )


def filter_relevant(df: DataFrame, threshold: float = RELEVANCE_THRESHOLD, stars_col: str = "stars") -> DataFrame:
    """Rows with stars strictly above ``threshold``; null stars never qualify."""
    return df.where(F.col(stars_col) > F.lit(threshold))


def relevant_sets(pairs: DataFrame, user_col: str = "user_no", item_col: str = "business_no") -> DataFrame:
    """Per user with a relevant pair: ``relevant`` ARRAY of distinct relevant items, ascending."""
    rel = pairs.where(F.col("relevant") == 1)
    return rel.groupBy(user_col).agg(F.sort_array(F.collect_list(item_col)).alias("relevant"))


def predicted_lists(pairs: DataFrame, user_col: str = "user_no", item_col: str = "business_no") -> DataFrame:
    """Per user: ``predicted`` ARRAY of all scored items, best prediction first, ties by id."""
    entries = F.array_sort(F.collect_list(F.struct((-F.col("prediction")).alias("_neg"), F.col(item_col).alias("_i"))))
    return pairs.groupBy(user_col).agg(F.transform(entries, lambda e: e["_i"]).alias("predicted"))


def rank_predictions(pairs: DataFrame, user_col: str = "user_no", item_col: str = "business_no") -> DataFrame:
    """Per scored pair: its 1-based ``rank`` within the user by prediction desc, ties by id.

    A per-user window would sort a dominant user's whole history in one
    task.  Instead every pair gets its position in the global order (user,
    prediction desc, item), a distributed range sort that splits any user
    over many ranges, and the rank is the distance from the user's first
    position (a partial aggregate, joined back with the sliced lookup).
    """
    order = [F.col(user_col).asc(), F.col("prediction").desc(), F.col(item_col).asc()]
    numbered = global_position(pairs.select(user_col, item_col, "prediction"), order, "_pos")
    firsts = numbered.groupBy(user_col).agg(F.min("_pos").alias("_first"))
    joined = lookup_by_index(numbered, firsts, user_col, "inner")
    rank = (F.col("_pos") - F.col("_first") + 1).cast("int")
    return joined.select(user_col, item_col, rank.alias("rank"), "prediction")


def join_actual_predicted(relevant: DataFrame, predicted: DataFrame, user_col: str = "user_no") -> DataFrame:
    """Users present in both: (user, relevant, predicted)."""
    return relevant.join(predicted, user_col, "inner").select(user_col, "relevant", "predicted")


def top_pairs(pairs: DataFrame, k: int, user_col: str, item_col: str) -> DataFrame:
    """Each user's ``k`` best scored pairs with their ``_rank``; Spark cuts to k rows per user before the shuffle."""
    w = Window.partitionBy(user_col).orderBy(F.col("prediction").desc(), F.col(item_col).asc())
    return pairs.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)


def _in_rank_order(column: str) -> Column:
    return F.transform(F.array_sort(F.collect_list(F.struct("_rank", column))), lambda e: e[column])


def truncate_lists(
    pairs: DataFrame, k: int = 3, out: str = "top", user_col: str = "user_no", item_col: str = "business_no"
) -> DataFrame:
    """Per user: ``out``, the first ``k`` entries of its predicted list, or all of them when it is shorter.

    Pairs are ranked before any list is built, so no list is longer than k.
    """
    return top_pairs(pairs, k, user_col, item_col).groupBy(user_col).agg(_in_rank_order(item_col).alias(out))


def ranking_pairs(pairs: DataFrame, k: int = 3, user_col: str = "user_no", item_col: str = "business_no") -> DataFrame:
    """(user, ranked, truth) of users with a relevant pair: the model's top ``k`` first, the relevant set second."""
    truth = relevant_sets(pairs, user_col, item_col).withColumnRenamed("relevant", "truth")
    return truncate_lists(pairs, k, "ranked", user_col, item_col).join(truth, user_col).select(user_col, "ranked", "truth")


def _relevant_counts(pairs: DataFrame, user_col: str) -> DataFrame:
    counts = pairs.groupBy(user_col).agg(F.sum("relevant").cast("bigint").alias("n_relevant"))
    return counts.where(F.col("n_relevant") > 0)


def ranked_flags(pairs: DataFrame, k: int = 3, user_col: str = "user_no", item_col: str = "business_no") -> DataFrame:
    """Per user with a relevant pair: n_relevant and ``flags``, the relevance of its top ``k`` pairs, best first."""
    flags = top_pairs(pairs, k, user_col, item_col).groupBy(user_col).agg(_in_rank_order("relevant").alias("flags"))
    return _relevant_counts(pairs, user_col).join(flags, user_col, "inner")


def _hits(flags: Column, k: int | None = None) -> Column:
    arr = F.slice(flags, 1, k) if k is not None else flags
    return F.aggregate(arr, F.lit(0), lambda acc, f: acc + f)


def _average_precision_sum(flags: Column) -> Column:
    start = F.struct(F.lit(0).alias("hits"), F.lit(0).alias("pos"), F.lit(0.0).alias("total"))

    def step(acc: Column, f: Column) -> Column:
        hits = acc["hits"] + f
        pos = acc["pos"] + 1
        total = acc["total"] + F.when(f == 1, hits.cast("double") / pos).otherwise(F.lit(0.0))
        return F.struct(hits.alias("hits"), pos.alias("pos"), total.alias("total"))

    return F.aggregate(flags, start, step)["total"]


def ranking_per_user(pairs: DataFrame, k: int = 3, user_col: str = "user_no", item_col: str = "business_no") -> DataFrame:
    """Ranked mode per user: n_relevant, hits_at_k, average_precision, precision_at_k."""
    f = ranked_flags(pairs, k, user_col, item_col)
    hits = _hits(F.col("flags"))
    return f.select(
        user_col,
        "n_relevant",
        hits.cast("int").alias(f"hits_at_{k}"),
        (_average_precision_sum(F.col("flags")) / F.col("n_relevant")).alias("average_precision"),
        (hits.cast("double") / F.lit(k)).alias(f"precision_at_{k}"),
    )


def list_scores(lists: DataFrame, relevant: DataFrame, k: int = 3, user_col: str = "user_no", item_col: str = "business_no") -> DataFrame:
    """Average precision and precision at ``k`` of given lists: (user, average_precision, precision_at_k).

    ``lists`` holds (user, rank, item) with ranks up to ``k``, and ``relevant`` the distinct (user, item) to be found.  Users
    with neither do not count.
    """
    found = lists.join(relevant.select(user_col, item_col, F.lit(1).alias("hit")), [user_col, item_col], "left")
    entries = F.array_sort(F.collect_list(F.struct("rank", F.coalesce("hit", F.lit(0)).alias("hit"))))
    flags = found.groupBy(user_col).agg(F.transform(entries, lambda e: e["hit"]).alias("flags"))
    sizes = relevant.groupBy(user_col).agg(_count().alias("n_relevant"))
    return flags.join(sizes, user_col).select(
        user_col,
        (_average_precision_sum(F.col("flags")) / F.col("n_relevant")).alias("average_precision"),
        (_hits(F.col("flags")).cast("double") / F.lit(k)).alias(f"precision_at_{k}"),
    )


def legacy_counts(pairs: DataFrame, k: int = 3, user_col: str = "user_no", item_col: str = "business_no") -> DataFrame:
    """Per user with a relevant pair: g_size = |first k scored ids| and h = relevant among them."""
    w = Window.partitionBy(user_col).orderBy(F.col(item_col).asc())
    first = pairs.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
    g = first.groupBy(user_col).agg(_count().alias("g_size"), F.sum("relevant").alias("h"))
    return _relevant_counts(pairs, user_col).join(g, user_col, "inner")


def ranking_legacy(pairs: DataFrame, k: int = 3, user_col: str = "user_no", item_col: str = "business_no") -> DataFrame:
    """Legacy mode per user: average_precision and precision_at_k with the lists swapped."""
    c = legacy_counts(pairs, k, user_col, item_col)
    return c.select(
        user_col,
        (F.col("h").cast("double") / F.col("g_size")).alias("average_precision"),
        (F.least(F.col("h"), F.lit(k)).cast("double") / F.lit(k)).alias(f"precision_at_{k}"),
    )


def mean_average_precision(pairs: DataFrame, k: int = 3, user_col: str = "user_no", item_col: str = "business_no") -> DataFrame:
    """Two rows (mode, map, n_users) for the ranked and legacy modes."""
    ranked = ranking_per_user(pairs, k, user_col, item_col)
    legacy = ranking_legacy(pairs, k, user_col, item_col)
    def summary(df: DataFrame, mode: str) -> DataFrame:
        return df.agg(F.avg("average_precision").alias("map"), _count().cast("bigint").alias("n_users")).select(
            F.lit(mode).alias("mode"), "map", "n_users"
        )
    return summary(ranked, "ranked").unionByName(summary(legacy, "legacy"))


def precision_at_k(
    pairs: DataFrame, ks: tuple[int, ...] = (3, 5), list_k: int = 3, user_col: str = "user_no", item_col: str = "business_no"
) -> DataFrame:
    """Rows (mode, k, precision) for both modes and every k in ``ks``.

    Ranked lists stay truncated at ``list_k``; the divisor is always k.
    """
    flags = ranked_flags(pairs, list_k, user_col, item_col)
    legacy = legacy_counts(pairs, list_k, user_col, item_col)
    ranked_cols = [F.avg(_hits(F.col("flags"), k).cast("double") / F.lit(k)).alias(f"_p{k}") for k in ks]
    legacy_cols = [F.avg(F.least(F.col("h"), F.lit(k)).cast("double") / F.lit(k)).alias(f"_p{k}") for k in ks]
    def rows(agg: DataFrame, mode: str) -> DataFrame:
        stacked = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"_p{k}").alias("precision")) for k in ks]))
        return agg.select(F.lit(mode).alias("mode"), stacked.alias("_s")).select("mode", F.col("_s.k").cast("int").alias("k"), "_s.precision")
    return rows(flags.agg(*ranked_cols), "ranked").unionByName(rows(legacy.agg(*legacy_cols), "legacy"))


EVALUATION_SCHEMA = T.StructType(
    [
        T.StructField("n_train", T.LongType()),
        T.StructField("n_test", T.LongType()),
        T.StructField("n_scored", T.LongType()),
        T.StructField("n_dropped", T.LongType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("map", T.DoubleType()),
        T.StructField("precision_at_3", T.DoubleType()),
        T.StructField("n_ranked_users", T.LongType()),
    ]
)


def evaluation_values(
    train: DataFrame, marked_test: DataFrame, k: int = 3, user_col: str = "user_no", item_col: str = "business_no"
) -> dict:
    """Scalar evaluation of a model, as a dict; each value comes from one Spark aggregate.

    ``marked_test`` is every test row scored with NaN for cold ids; it is
    written once, since both the RMSE and the ranking read it.
    """
    n_train = train.count()
    marked_test = materialize(marked_test, "scored_test")
    r = rmse_summary(marked_test).first()
    predictions = marked_test.where(~F.isnan("prediction"))
    per_user = ranking_per_user(scored_pairs(predictions, user_col, item_col), k, user_col, item_col)
    m = per_user.agg(
        F.avg("average_precision").alias("map"), F.avg(f"precision_at_{k}").alias("p"), _count().alias("n")
    ).first()
    return {
        "n_train": int(n_train),
        "n_test": int(r["n_scored"] + r["n_dropped"]),
        "n_scored": int(r["n_scored"]),
        "n_dropped": int(r["n_dropped"]),
        "rmse": r["rmse"],
        "map": m["map"],
        "precision_at_3": m["p"],
        "n_ranked_users": int(m["n"]),
    }


def evaluate_predictions(spark: SparkSession, train: DataFrame, marked_test: DataFrame, k: int = 3) -> DataFrame:
    """One-row evaluation summary: counts, RMSE, MAP and precision at k (ranked mode)."""
    values = evaluation_values(train, marked_test, k)
    return spark.createDataFrame([tuple(values[f.name] for f in EVALUATION_SCHEMA.fields)], EVALUATION_SCHEMA)
