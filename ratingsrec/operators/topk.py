"""Top-k recommendations from a factor model.

``top_k_items`` finds every user's exact best items without scoring all
pairs.  Users and items are cut into blocks of bounded size, and every user
block meets every item block in one task.  There, near items lie in common
boxes; a box's corners bound the scores in it, so a user skips every box that
cannot hold an item as good as the k-th found so far.  With few factors that
leaves a handful of boxes; with many, up to all of them are scored, by matrix
products.  No pair is ever emitted as a row; a final per-user ``row_number``
(which Spark plans as a partial ``WindowGroupLimit`` before its shuffle)
merges the block winners.  Ties are broken by item id ascending.

``approx_top_k_items`` trades exactness for cost: users are bucketed by the
direction of their vector (signs against fixed random hyperplanes), each
bucket's mean direction picks a fixed share of the catalogue, and each user is
served only from its bucket's share.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingsrec.functions.columns import dot
from ratingsrec.sources.writers import materialize

# Users in a block, and numbers in the vectors of an item block.  They bound a task's memory to a few hundred megabytes.
# Every user is compared with every item block, so these are as large as that allows: the search of a block takes much
# less than twice as long for twice the items.
BLOCK_SIZE, BLOCK_NUMBERS = 1 << 17, 1 << 23

# Users for whom a block of its own is worthwhile while there are idle cores.
LEAST_BLOCK = 4096

# Items in a box, and users that are compared with the boxes together.
BOX, TOGETHER = 128, 2048


def _near_rows(rows: np.ndarray, size: int) -> list[np.ndarray]:
    """Positions of ``rows`` in groups of at most ``size``, split at the median of whatever column is widest."""
    todo, groups = [np.arange(len(rows))], []
    while todo:
        part = todo.pop()
        if len(part) <= size:
            groups.append(np.sort(part))
            continue
        values = rows[part]
        column = values[:, np.ptp(values, axis=0).argmax()]
        order = np.argpartition(column, len(part) // 2)
        todo += [part[order[len(part) // 2 :]], part[order[: len(part) // 2]]]
    return groups


class ItemBoxes:
    """Items grouped into boxes of near vectors, for exact searches of the largest products."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        groups = _near_rows(vectors, BOX)
        self.ids, self.vectors = [ids[g] for g in groups], [vectors[g] for g in groups]
        self.low = np.array([v.min(axis=0) for v in self.vectors])
        self.high = np.array([v.max(axis=0) for v in self.vectors])

    def best_share(self, direction: np.ndarray, wanted: int) -> ItemBoxes:
        """Only the ``wanted`` items with the largest products with ``direction``; equal ones by id."""
        ids, vectors = np.concatenate(self.ids), np.concatenate(self.vectors)
        scores = vectors @ direction
        kept = np.ones(len(ids), bool)
        if wanted < len(ids):
            last = np.partition(scores, -wanted)[-wanted]
            kept = scores > last
            at = np.flatnonzero(scores == last)
            kept[at[np.argsort(ids[at])[: wanted - np.count_nonzero(kept)]]] = True
        ends = np.cumsum([len(i) for i in self.ids])[:-1]
        parts = [(i[m], v[m], n) for n, (i, v, m) in enumerate(zip(self.ids, self.vectors, np.split(kept, ends))) if m.any()]
        found = ItemBoxes.__new__(ItemBoxes)
        found.ids, found.vectors, boxes = [p[0] for p in parts], [p[1] for p in parts], [p[2] for p in parts]
        found.low, found.high = self.low[boxes], self.high[boxes]
        return found

    def search(self, x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the ``k`` best items of each row of ``x``, best first, ties by id; a score of -inf is no item.

        It is fastest where the rows point in similar directions: most boxes are then left out for all of them at once.
        """
        best = np.full((len(x), k), -np.inf, np.float32)
        ids = np.full((len(x), k), np.iinfo(np.int64).max)
        up, down = np.maximum(x, 0).T, np.minimum(x, 0).T
        rounding = 1e-12 * (np.abs(x) @ np.maximum(np.abs(self.high), np.abs(self.low)).max(axis=0))
        length = np.linalg.norm(x, axis=1)
        unit = x / np.where(length > 0, length, 1)[:, None]
        ends = [side * end for side in (self.low, self.high) for end in (unit.min(axis=0), unit.max(axis=0))]
        above = np.max(ends, axis=0).sum(axis=1)  # no score in a box is above this times the row's length
        middle = unit.mean(axis=0)
        todo = np.argsort(-(self.high @ np.maximum(middle, 0) + self.low @ np.minimum(middle, 0)), kind="stable")
        least, together = np.full(len(x), -np.inf), 4
        while len(todo):
            boxes, todo = todo[:together], todo[together:]
            reach = self.high[boxes] @ up + self.low[boxes] @ down  # no score in a box is above
            for box, most in zip(boxes, reach):
                rows = np.flatnonzero(most >= least)
                if not len(rows):
                    continue
                scores = (x[rows] @ self.vectors[box].T).astype(np.float32)
                good = scores.max(axis=1) >= best[rows, -1]
                rows, scores = rows[good], scores[good]
                both, both_ids, every = [best[rows]], [ids[rows]], np.arange(len(rows))
                for _ in range(min(k, scores.shape[1])):
                    first = scores.argmax(axis=1)
                    both.append(scores[every, first][:, None])
                    both_ids.append(self.ids[box][first][:, None])
                    scores[every, first] = -np.inf
                both, both_ids = np.concatenate(both, axis=1), np.concatenate(both_ids, axis=1)
                order = np.lexsort((both_ids, -both), axis=1)[:, :k]
                best[rows], ids[rows] = np.take_along_axis(both, order, axis=1), np.take_along_axis(both_ids, order, axis=1)
                bar = best[rows, -1].astype(float)
                least[rows] = bar - 1e-6 * np.abs(bar) - rounding[rows]
            needed = np.divide(least, length, out=np.full(len(x), -np.inf), where=length > 0).min(initial=np.inf)
            todo, together = todo[above[todo] >= needed], min(2 * together, 256)
        return ids, best


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _block_winners(k: int, user_col: str, item_col: str, directions: dict[int, np.ndarray] | None = None, share: float = 1.0):
    """Per block pair: each user's k best items, with ``directions`` from the share of the items that suits their bucket."""

    def winners(users: pa.Table, items: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.float32))]

        def add(numbers: np.ndarray, x: np.ndarray, boxes: ItemBoxes) -> None:
            length = np.linalg.norm(x, axis=1, keepdims=True)
            for near in _near_rows(x / np.where(length > 0, length, 1), TOGETHER):
                ids, scores = boxes.search(x[near], k)
                row, place = np.nonzero(scores > -np.inf)
                found.append((numbers[near][row].astype(np.int32), ids[row, place].astype(np.int32), scores[row, place]))

        if len(users) and len(items):
            numbers, x = users.column("_id").to_numpy(), _matrix(users.column("_v"))
            boxes = ItemBoxes(items.column("_id").to_numpy().astype(np.int64), _matrix(items.column("_v")))
            if directions is None:
                add(numbers, x, boxes)
            else:
                buckets = users.column("_bucket").to_numpy()
                for bucket in np.unique(buckets):
                    own = buckets == bucket
                    add(numbers[own], x[own], boxes.best_share(directions[int(bucket)], max(k, math.ceil(share * len(items)))))
        return pa.table(dict(zip((user_col, item_col, "score"), map(np.concatenate, zip(*found)))))

    return winners


def _written_vectors(factors: DataFrame, name: str) -> DataFrame:
    """(_id, _v) of a factor table, written once: blocks are sized by a count before they are dealt out."""
    return materialize(factors.select(F.col("id").alias("_id"), F.col("features").alias("_v")), name)


def _block_counts(n_users: int, n_items: int, numbers: int, cores: int, block_size: int | None) -> tuple[int, int]:
    """Blocks of users and of items, whose vectors hold ``numbers`` in all; ``block_size`` users and twice as many items, if given."""
    idle = min(cores, math.ceil(n_users / LEAST_BLOCK))
    item_blocks = n_items / (2 * block_size) if block_size else numbers / BLOCK_NUMBERS
    return max(1, idle, math.ceil(n_users / (block_size or BLOCK_SIZE))), max(1, math.ceil(item_blocks))


def _meet_in_blocks(
    users: DataFrame, items: DataFrame, winners, user_col: str, item_col: str, block_size: int | None = None
) -> DataFrame:
    """(user, item, score) that ``winners`` finds for every block of ``users`` with every block of ``items``."""
    spark = users.sparkSession
    n_items, numbers = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("_v")), F.lit(0))).first()
    nb_u, nb_i = _block_counts(users.count(), n_items, numbers, spark.sparkContext.defaultParallelism, block_size)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # Blocks are small but take long, so tasks must not be joined by their size.
    tasks = max(nb_u * nb_i, int(spark.conf.get("spark.sql.shuffle.partitions")))
    users = users.withColumn("_ub", F.pmod(F.col("_id"), F.lit(nb_u))).withColumn("_ib", every(nb_i)).repartition(tasks, "_ub", "_ib")
    items = items.withColumn("_ib", F.pmod(F.col("_id"), F.lit(nb_i))).withColumn("_ub", every(nb_u)).repartition(tasks, "_ub", "_ib")
    cogrouped = users.groupBy("_ub", "_ib").cogroup(items.groupBy("_ub", "_ib"))
    return cogrouped.applyInArrow(winners, f"{user_col} int, {item_col} int, score float")


def top_k_items(
    user_factors: DataFrame,
    item_factors: DataFrame,
    k: int = 3,
    user_col: str = "user_no",
    item_col: str = "business_no",
    block_size: int | None = None,
) -> DataFrame:
    """Exact top ``k`` items per user: (user, rank INT, item, score FLOAT).

    Every user of ``user_factors`` gets min(k, number of items) rows, best
    first; already-rated items are included.  Blocks hold ``block_size``
    users and twice as many items; by default, as many as fit a task.
    """
    users, items = _written_vectors(user_factors, "user_vectors"), _written_vectors(item_factors, "item_vectors")
    winners = _meet_in_blocks(users, items, _block_winners(k, user_col, item_col), user_col, item_col, block_size)
    return rank_within(winners, user_col, item_col, "score", k)


def rank_within(df: DataFrame, user_col: str, item_col: str, score_col: str, k: int | None) -> DataFrame:
    """Number each user's rows 1.. by score descending, ties by item; keep the first ``k``."""
    w = Window.partitionBy(user_col).orderBy(F.col(score_col).desc(), F.col(item_col).asc())
    ranked = df.withColumn("rank", F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select(user_col, F.col("rank").cast("int"), item_col, score_col)


def user_subset(
    train: DataFrame, users: Iterable[int] | DataFrame | None = None, n: int = 3, user_col: str = "user_no"
) -> DataFrame:
    """Users to recommend for: requested ones that have training rows.

    With no request, the ``n`` smallest trained indices (a distributed
    top-n, not a sort of all users).  Repeats collapse and unknown or
    untrained users are left out.
    """
    trained = train.select(F.col(user_col).cast("int").alias(user_col)).distinct()
    if users is None:
        return trained.orderBy(user_col).limit(n)
    if isinstance(users, DataFrame):
        wanted = users.select(F.col(user_col).cast("int").alias(user_col)).distinct()
    else:
        ids = sorted({int(u) for u in users})
        schema = T.StructType([T.StructField(user_col, T.IntegerType())])
        wanted = train.sparkSession.createDataFrame([(u,) for u in ids], schema)
    return wanted.join(trained, user_col, "left_semi")


def nest_recommendations(
    ranked: DataFrame, user_col: str = "user_no", item_col: str = "business_no", score_col: str = "score"
) -> DataFrame:
    """One row per user with ``recommendations`` ARRAY<STRUCT<item, rating>>, best first.

    Each user holds at most k rows here, so the collected list is bounded.
    """
    entries = F.array_sort(F.collect_list(F.struct(F.col("rank").alias("_r"), F.col(item_col).alias(item_col), F.col(score_col).alias("rating"))))
    nested = ranked.groupBy(user_col).agg(entries.alias("_e"))
    recs = F.transform(F.col("_e"), lambda e: F.struct(e[item_col].alias(item_col), e["rating"].alias("rating")))
    return nested.select(user_col, recs.alias("recommendations"))


def explode_recommendations(recs: DataFrame, user_col: str = "user_no", item_col: str = "business_no") -> DataFrame:
    """One row per list entry with its 1-based ``position``; empty lists give no row."""
    exploded = recs.select(user_col, F.posexplode("recommendations").alias("_pos", "_reco"))
    return exploded.select(
        user_col,
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_reco")[item_col].alias(item_col),
        F.col("_reco")["rating"].alias("rating"),
    )


def recommendation_fields(recs: DataFrame, user_col: str = "user_no", item_col: str = "business_no") -> DataFrame:
    """The item and rating of each user's first (best) entry; null for an empty list."""
    first = F.get(F.col("recommendations"), 0)
    return recs.select(user_col, first[item_col].alias(f"best_{item_col}"), first["rating"].alias("best_rating"))


def _hyperplanes(rank: int, planes: int, seed: int) -> list[list[float]]:
    rng = np.random.default_rng(seed)
    return rng.standard_normal((planes, rank)).tolist()


def approx_top_k_items(
    user_factors: DataFrame,
    item_factors: DataFrame,
    k: int = 3,
    user_col: str = "user_no",
    item_col: str = "business_no",
    planes: int = 8,
    share: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Near-best top ``k`` items per user with exact scores of the items chosen.

    Users fall into at most 2^``planes`` direction buckets.  Each bucket's
    mean direction picks the best ``share`` of all items, however many there
    are, and the bucket's users are scored against those only.
    """
    schema = T.StructType(
        [
            T.StructField(user_col, T.IntegerType()),
            T.StructField("rank", T.IntegerType()),
            T.StructField(item_col, T.IntegerType()),
            T.StructField("score", T.FloatType()),
        ]
    )
    spark = user_factors.sparkSession
    users = _written_vectors(user_factors, "user_vectors")
    first = users.select(F.size("_v").alias("r")).first()
    if first is None:
        return spark.createDataFrame([], schema)
    rank = int(first["r"])
    hp = _hyperplanes(rank, planes, seed)
    v = F.col("_v")
    norm = F.sqrt(dot(v, v))
    unit = F.transform(v, lambda e: F.when(norm > 0, e.cast("double") / norm).otherwise(F.lit(0.0)))
    bucket = F.lit(0)
    for i, plane in enumerate(hp):
        side = dot(v, F.array(*[F.lit(float(p)) for p in plane])) >= 0
        bucket = bucket + F.when(side, F.lit(1 << i)).otherwise(F.lit(0))
    users = users.withColumn("_bucket", bucket)
    sums = [F.sum(F.get(unit, j)).alias(f"_s{j}") for j in range(rank)]
    means = users.groupBy("_bucket").agg(*sums).collect()  # at most 2^planes rows
    directions = {r["_bucket"]: np.array(r[1:], float) for r in means}
    items = _written_vectors(item_factors, "item_vectors")
    winners = _block_winners(k, user_col, item_col, directions, share)
    return rank_within(_meet_in_blocks(users, items, winners, user_col, item_col), user_col, item_col, "score", k)
