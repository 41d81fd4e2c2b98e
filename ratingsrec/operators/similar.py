"""The most similar items by the users they share, such as 'people who liked this also liked'.

Two items' similarity is the number of users who like both, over the number who like at least one.  Only items that share
a user can be similar, so pairs are made per user and counted.  A user with very many likes would make the square of them.
Such users make no pairs:

- Pairs that also share another user get the heavy users' part of the count from the short list of heavy users that each
  item carries.
- Pairs that share heavy users alone differ only in that list and in the number of likes.  Items equal in both are one
  class.  A class has the same best partners for all its members, and of every other class only the first few by id can be
  among them, so classes are compared instead of items.

Pairs are by far the most rows.  They hold only the items' numbers, which follow the order of the ids, until each item has
its best partners.

The result is exact whatever number of likes makes a user heavy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingsrec.operators.encoding import global_position, lookup_by_index
from ratingsrec.sources.writers import materialize

#: Likes of a user beyond which no pairs are made for them.
HEAVY_LIKES = 1000


def _similarity(common: Column, a: Column, b: Column) -> Column:
    return common / (a + b - common)


def _first_k(df: DataFrame, group: list[str], k: int, other: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("similarity"), other)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def similar_items(likes: DataFrame, k: int = 3, heavy_likes: int = HEAVY_LIKES) -> DataFrame:
    """(item, rank, similar, n_common, similarity): the ``k`` most similar items of each, ties to the lower id.

    ``likes`` holds (user, item) without nulls; repeated rows count once.  Items that share no user are not similar.
    """
    likes = materialize(likes.select("user", "item").distinct(), "likes")
    names = global_position(likes.select("item").distinct(), [F.col("item").asc()], "no").select(F.col("no").cast("int").alias("no"), "item")
    likes = materialize(likes.join(names, "item").select("user", F.col("no").alias("item")), "numbered_likes")
    heavy = likes.groupBy("user").count().where(F.col("count") > heavy_likes).select("user", F.lit(True).alias("heavy"))
    likes = likes.join(heavy, "user", "left")
    items = materialize(
        likes.groupBy("item").agg(
            F.count("*").alias("n"), F.array_sort(F.collect_list(F.when(F.col("heavy"), F.col("user")))).alias("heavies")
        ),
        "items",
    )
    found = _pairs_of_light_users(likes.where("heavy is null").select("user", "item"), items).unionByName(_pairs_of_heavy_users(items.where("size(heavies) > 0"), k))
    # A pair can come both ways; the count with light users is the whole one.
    best = found.groupBy("item", "similar").agg(F.max("n_common").alias("n_common"), F.max("similarity").alias("similarity"))
    ranked = _first_k(best, ["item"], k, "similar").withColumnsRenamed({"item": "x", "similar": "y"})
    named = ranked.join(names.withColumnRenamed("no", "x"), "x").join(names.select(F.col("no").alias("y"), F.col("item").alias("similar")), "y")
    return named.select("item", "rank", "similar", "n_common", "similarity")


def _pairs_of_light_users(light: DataFrame, items: DataFrame) -> DataFrame:
    """Every ordered pair that shares a light user, with all users it shares."""
    pairs = (
        light.withColumnRenamed("item", "x")
        .join(light.withColumnRenamed("item", "y"), "user")
        .where("x < y")
        .groupBy("x", "y")
        .agg(F.count("*").alias("light"))
    )
    for number, side in ("xa", "yb"):
        pairs = lookup_by_index(pairs, items.select(F.col("item").alias(number), F.struct("n", "heavies").alias(side)), number)
    common = F.col("light") + F.size(F.array_intersect("a.heavies", "b.heavies"))
    counted = pairs.select("x", "y", common.alias("n_common"), _similarity(common, F.col("a.n"), F.col("b.n")).alias("similarity"))
    both = F.explode(F.array(F.struct(F.col("x").alias("item"), F.col("y").alias("similar")), F.struct(F.col("y").alias("item"), F.col("x").alias("similar"))))
    return counted.select(both.alias("pair"), "n_common", "similarity").select("pair.*", "n_common", "similarity")


def _pairs_of_heavy_users(items: DataFrame, k: int) -> DataFrame:
    """For every item the best partners by the heavy users they share: ``k``, besides the item itself."""
    order = Window.partitionBy("heavies", "n").orderBy("item")
    firsts = items.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    classes = materialize(firsts.groupBy("heavies", "n").agg(F.collect_list("item").alias("firsts")), "classes")
    each = classes.withColumn("user", F.explode("heavies"))
    a = each.select("user", F.struct("heavies", "n").alias("own"))
    b = each.select("user", F.col("heavies").alias("other"), F.col("n").alias("m"), "firsts")
    met = a.join(b, "user").groupBy("own", "other", "m").agg(F.count("*").alias("n_common"), F.first("firsts").alias("firsts"))
    partners = met.select(
        "own", F.explode("firsts").alias("similar"), "n_common", _similarity(F.col("n_common"), F.col("own.n"), F.col("m")).alias("similarity")
    )
    best = _first_k(partners, ["own"], k + 1, "similar").select("own.*", "similar", "n_common", "similarity")
    return items.join(best, ["heavies", "n"]).where("item <> similar").select("item", "similar", "n_common", "similarity")
