"""Readable names for recommendations.

A name lookup maps an index to a display name through the id dictionary
and a dimension table, matched on the exact id (never on the name, which
repeats).  Lookups join the dictionary, one row per id, rather than every
review, so there are no per-review copies to remove afterwards.  When names
are needed for a handful of recommendations, the dictionary is first cut to
the indices at hand, so the dimension join sees a small side that adaptive
execution broadcasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsrec.operators.encoding import global_position
from ratingsrec.operators.topk import top_k_items
from ratingsrec.sources.writers import materialize


def name_lookup(dictionary: DataFrame, dimension: DataFrame, key: str, index_col: str, ids: DataFrame | None = None) -> DataFrame:
    """(index, name) for dictionary ids present in ``dimension``; null names stay null.

    ``ids``, when given, holds the indices to look up (a column ``index_col``).
    """
    entries = dictionary.select(key, index_col)
    if ids is not None:
        entries = entries.join(ids.select(index_col).distinct(), index_col, "left_semi")
    return entries.join(dimension.select(key, "name"), key, "inner").select(index_col, "name")


def distinct_name_pairs(user_lookup: DataFrame, business_lookup: DataFrame) -> DataFrame:
    """(side, no, name) for both sides, each pair once."""
    users = user_lookup.select(F.lit("user").alias("side"), F.col("user_no").alias("no"), "name")
    businesses = business_lookup.select(F.lit("business").alias("side"), F.col("business_no").alias("no"), "name")
    return users.unionByName(businesses).distinct()


def attach_name(rows: DataFrame, lookup: DataFrame, index_col: str, out: str) -> DataFrame:
    """Left join ``lookup`` on ``index_col``, adding ``out``; no row is added or removed."""
    named = lookup.select(index_col, F.col("name").alias(out))
    return rows.join(named, index_col, "left").select(*rows.columns, out)


def named_recommendations(
    recs: DataFrame,
    user_dict: DataFrame,
    business_dict: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
) -> DataFrame:
    """(user_no, user_name, rank, business_no, business_name, score) for ranked recommendation rows."""
    user_names = name_lookup(user_dict, users, "user_id", "user_no", ids=recs)
    business_names = name_lookup(business_dict, businesses, "business_id", "business_no", ids=recs)
    named = attach_name(attach_name(recs, user_names, "user_no", "user_name"), business_names, "business_no", "business_name")
    return named.select("user_no", "user_name", "rank", "business_no", "business_name", "score")


def recommend_for_ids(
    requested: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    user_dict: DataFrame,
    business_dict: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    k: int = 3,
) -> DataFrame:
    """Named top ``k`` for the ``user_id`` values of ``requested``, and a row for each id that gets none.

    Returns (user_id, status, user_name, rank, business_id, business_name,
    score).  ``status`` is 'recommended' for users with a factor vector, with
    ranks from 1.  Other ids have one row of rank 0: 'untrained' when the
    dictionary holds the id, else 'unknown'.  Repeated ids collapse and nulls
    are ignored; ids and names match byte for byte.
    """
    ids = requested.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    trained = user_factors.select(F.col("id").alias("user_no"), F.lit(True).alias("_trained"))
    status = F.when(F.col("_trained"), "recommended").when(F.col("user_no").isNotNull(), "untrained").otherwise("unknown")
    asked = (
        ids.join(user_dict.select("user_id", "user_no"), "user_id", "left")
        .join(trained, "user_no", "left")
        .join(users.select("user_id", F.col("name").alias("user_name")), "user_id", "left")
        .select("user_id", "user_no", status.alias("status"), "user_name")
    )
    asked = materialize(asked, "requested_users")
    wanted = asked.where("status = 'recommended'").select(F.col("user_no").alias("id"))
    recs = top_k_items(user_factors.join(wanted, "id", "left_semi"), item_factors, k)
    named = business_dict.select("business_no", "business_id").join(
        businesses.select("business_id", F.col("name").alias("business_name")), "business_id", "left"
    )
    found = recs.join(named, "business_no", "left")
    return asked.join(found, "user_no", "left").select(
        "user_id", "status", "user_name", F.coalesce("rank", F.lit(0)).alias("rank"), "business_id", "business_name", "score"
    )


def project_report(named: DataFrame) -> DataFrame:
    """The report shape: user, user name, nested (business_no, rating), business name."""
    reco = F.struct(F.col("business_no").alias("business_no"), F.col("score").alias("rating"))
    return named.select("user_no", "user_name", reco.alias("reco"), "business_name")


def order_report(recs: DataFrame) -> DataFrame:
    """Number rows by user ascending, then score ascending, business descending (best last).

    ``position`` is 1-based over the whole report; the numbering is a
    distributed range sort, not a single-partition window.
    """
    order = [F.col("user_no").asc(), F.col("score").asc(), F.col("business_no").desc()]
    numbered = global_position(recs.select("user_no", "business_no", "score"), order, "position", start=1)
    return numbered.select(F.col("position").cast("bigint"), "user_no", "business_no", "score")


def recommendations_with_ids(recs: DataFrame, user_dict: DataFrame, business_dict: DataFrame) -> DataFrame:
    """Translate indices back to the original string ids, byte for byte."""
    u = user_dict.select("user_no", "user_id").join(recs.select("user_no").distinct(), "user_no", "left_semi")
    b = business_dict.select("business_no", "business_id").join(recs.select("business_no").distinct(), "business_no", "left_semi")
    return recs.join(u, "user_no", "inner").join(b, "business_no", "inner").select("user_id", "rank", "business_id", "score")
