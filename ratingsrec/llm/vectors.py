"""Exact near-duplicate links and approximate nearest neighbours of embedding vectors.

Both split the work into tiles: a bounded slice of rows against another bounded slice, as one matrix product or one
index.  Large cells and query sets become more tiles, never a larger task.
"""

from __future__ import annotations

from math import erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingsrec.llm.common import connected_components, written

COSINE = 0.98
#: Rows on each side of a tile.
TILE = 2048
#: Vectors that pivots are chosen from, and how many of a label's it takes for each of its pivots.
SAMPLE, PER_PIVOT = 4096, 8
#: Most cells that a vector may be copied to on average, measured on the sample.  It decides the number of pivots.
COPIES = 4

NEIGHBOURS = 20
#: Projections of the collision index, and the share of them that must collide before a vector is verified.
PROJECTIONS, COLLISIONS = 64, 0.85
#: A search ends when a vector as near as the last neighbour found would have been verified with the probability that lies
#: so many standard deviations above the mean: 0.95.
CERTAINTY = 1.65
#: Queries of a tile after which it is known how many vectors have to be verified.
TRIED = 8
#: Largest share of a tile that may have to be verified for the index to be used: counting collisions costs more than a
#: matrix product, by far if there are many.
WORTHWHILE = 0.05
#: Least number of tasks that tiles are dealt to, so that few of them share one.
SPREAD = 64
#: First half-width of a window for vectors of norm 1 in one dimension, and how much each round widens it.
FIRST_WIDTH, WIDEN = 1.8, 1.1


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose embedding is not null or zero and holds only finite numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def tiles(first: DataFrame, second: DataFrame, keys: list[str], size: int = TILE) -> DataFrame:
    """Rows of both sides, marked by ``own`` (true for the first), with columns ``_a`` and ``_b`` that number the tiles.

    Within equal ``keys``, every row of the first side meets every row of the second in exactly one tile.
    """
    slices = lambda df, name: df.groupBy(*keys).agg(F.ceil(F.count("*") / size).cast("int").alias(name))
    counts = slices(first, "_na").join(slices(second, "_nb"), keys)
    place = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    a = first.join(counts, keys).withColumn("_a", place("_na")).withColumn("_b", every("_nb")).withColumn("own", F.lit(True))
    b = second.join(counts, keys).withColumn("_b", place("_nb")).withColumn("_a", every("_na")).withColumn("own", F.lit(False))
    return a.unionByName(b).drop("_na", "_nb")


def near_pivots(rows: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Which pivots' cells each row must be in, and the number of its nearest pivot, its home.  All are unit vectors.

    A vector with its home at pivot p lies on p's side of the plane halfway between p and the row's own home.  By the
    triangle inequality it can be within ``radius`` of the row only if that plane is.
    """
    apart = np.maximum(0, 2 - 2 * rows @ pivots.T)  # squared distances
    home = apart.argmin(axis=1)
    between = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))[home]
    return apart - apart.min(axis=1, keepdims=True) <= 2 * radius * between + 1e-9, home


def spread_out(rows: np.ndarray, n: int) -> np.ndarray:
    """``n`` of the rows, each as far as possible from those before it, so that clusters get a pivot of their own first."""
    picked, nearest = [0], rows @ rows[0]
    while len(picked) < n:
        picked.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, rows @ rows[picked[-1]])
    return rows[picked]


def choose_pivots(distinct: DataFrame, radius: float) -> dict[int, np.ndarray]:
    """Pivots of each label: as many, doubling, as leave a vector in no more than ``COPIES`` cells on average.

    In many dimensions most vectors are near most planes, and more pivots would multiply the table instead of parting it.
    A label without pivots is one cell.
    """
    some = distinct.select("label", "embedding").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
    labels, chosen = some.column("label").to_numpy(), {}
    for label in np.unique(labels):
        rows = unit(matrix(some.column("embedding").take(pa.array(np.flatnonzero(labels == label)))))
        pivots = spread_out(rows, max(1, len(rows) // PER_PIVOT))
        for n in (2**k for k in range(1, len(pivots).bit_length())):
            if near_pivots(rows, pivots[:n], radius)[0].sum(axis=1).mean() <= COPIES:
                chosen[label.item()] = pivots[:n]
    return chosen


def cells(distinct: DataFrame, radius: float) -> DataFrame:
    """``distinct`` (id, label, copies, embedding) with ``cell`` and ``home``: one home row each, and boundary copies.

    A vector's home is the nearest pivot of its label.  Copies go to all cells whose vectors can be within ``radius``.
    """
    shared = distinct.sparkSession.sparkContext.broadcast(choose_pivots(distinct, radius))

    def place(batches):
        for batch in batches:
            labels = np.array(batch.column("label").to_pylist())
            rows, cell, home = [], [], []
            for label in np.unique(labels):
                at = np.flatnonzero(labels == label)
                centres = shared.value.get(label.item())
                if centres is None:
                    near, nearest = np.ones((len(at), 1), bool), np.zeros(len(at), int)
                else:
                    near, nearest = near_pivots(unit(matrix(batch.column("embedding").take(pa.array(at)))), centres, radius)
                row, column = np.nonzero(near)
                rows.append(at[row]), cell.append(column), home.append(column == nearest[row])
            if rows:
                placed = batch.take(pa.array(np.concatenate(rows)))
                yield placed.append_column("cell", pa.array(np.concatenate(cell).astype(np.int32))).append_column("home", pa.array(np.concatenate(home)))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in distinct.schema)
    return distinct.mapInArrow(place, f"{schema}, cell int, home boolean")


def near_duplicates(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Two vectors link when their labels are equal and not null and their cosine, in double precision, reaches ``cosine``.
    ``n_links`` counts a vector's links, ``component_id`` is the smallest vec_id that it reaches, and the vector with
    that id is kept.  Unusable vectors link with nothing.  Equal vectors are compared once and counted as often as they
    occur.  Vectors have equally many dimensions; rows that repeat a vec_id are separate vectors of one component.
    """
    good = usable(vectors.select("vec_id", "embedding", "label").where("label is not null"))
    distinct = written(
        good.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors"
    )
    placed = written(cells(distinct, float(np.sqrt(2 - 2 * cosine))), "cells")

    def link(table: pa.Table) -> pa.Table:
        own = np.array(table.column("own"))
        ids, copies = np.array(table.column("id")), np.array(table.column("copies"))
        rows = unit(matrix(table.column("embedding")))
        a, b = np.flatnonzero(own), np.flatnonzero(~own)
        linked = (rows[a] @ rows[b].T >= cosine) & (ids[a][:, None] != ids[b])
        x, y = np.nonzero(linked)
        x, y = a[x], b[y]
        root = ids.copy()
        while len(x):  # spread the smallest id over every linked group
            before = root.copy()
            np.minimum.at(root, x, root[y])
            np.minimum.at(root, y, root[x])
            if (root == before).all():
                break
        n = np.bincount(x, copies[y], len(ids)).astype(np.int64)
        some = np.unique(np.concatenate([x, y]))
        return pa.table({"id": ids[some], "links": n[some], "root": root[some]})

    keys = ["label", "cell"]
    columns = [*keys, "id", "copies", "embedding"]
    found = written(
        tiles(placed.where("home").select(columns), placed.select(columns), keys)
        .groupBy(*keys, "_a", "_b")
        .applyInArrow(link, "id long, links long, root long"),
        "links",
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = (
        good.join(distinct, ["label", "embedding"])
        .join(links, "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "vec_id",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    bad = vectors.select("vec_id", "embedding", "label").join(known.select("vec_id"), "vec_id", "left_anti")
    alone = bad.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return known.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def norm_band(embedding: Column) -> Column:
    """A number that vectors share only if none is more than twice as long as another."""
    squares = F.aggregate(embedding, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return F.coalesce(F.floor(F.log2(squares) / 2).cast("int"), F.lit(-9999))  # the least squares vanish


class CollisionIndex:
    """Counts in how many projections a vector falls into a window centred on the query.

    The largest inner product becomes the smallest distance by giving every vector one more component that brings all
    to the same norm.  Each projection keeps its values sorted; widening a window only visits what it newly covers.
    """

    def __init__(self, rows: np.ndarray, projections: int = PROJECTIONS):
        norms = (rows**2).sum(axis=1)
        lifted = np.column_stack([rows, np.sqrt(np.maximum(0, norms.max() - norms))])
        self.rows, self.top = rows, np.sqrt(norms.max())
        # Orthogonal directions, as many bases as it takes: they repeat each other least.
        random, d = np.random.default_rng(0), lifted.shape[1]
        bases = [np.linalg.qr(random.standard_normal((d, d)))[0] for _ in range(-(-projections // d))]
        self.directions = np.concatenate(bases, axis=1)[:, :projections]
        values = (lifted @ self.directions).T
        self.order = values.argsort(axis=1, kind="stable")
        self.values = np.take_along_axis(values, self.order, axis=1)

    def search(self, query: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
        """The inner products of all rows that were verified, among them the best ``k``; -inf for others and for ``own`` rows.

        A difference of length d falls on a direction with variance d * d / dimensions, which tells how often a vector at
        the last neighbour's distance collides in windows of a given width.
        """
        m, n = self.values.shape
        length = np.linalg.norm(query)
        centre = (query / length * self.top) @ self.directions[:-1]  # a query's length changes no order
        counts = np.full(n, m, np.int16)  # the first windows cover most values, so count down from all
        low, high = [0] * m, [n] * m
        width, step = FIRST_WIDTH * self.top / np.sqrt(len(self.directions)), -1
        scores = np.full(n, -np.inf)
        unseen = np.ones(n, bool)
        least = COLLISIONS * m
        while True:
            down = [v.searchsorted(c) for v, c in zip(self.values, centre - width)]
            up = [v.searchsorted(c, "right") for v, c in zip(self.values, centre + width)]
            for ids, *ends in zip(self.order, *((low, down, up, high) if step < 0 else (down, low, high, up))):
                counts[ids[ends[0] : ends[1]]] += step  # a vector occurs once in each projection
                counts[ids[ends[2] : ends[3]]] += step
            found = np.flatnonzero((counts >= least) & unseen)
            unseen[found] = False
            scores[found] = self.rows[found] @ query
            scores[own] = -np.inf
            if not unseen.any():
                return scores
            if n > k and (last := np.partition(scores, -k)[-k]) > -np.inf:
                apart = np.sqrt(max(0.0, 2 * self.top * (self.top - last / length)))
                hit = erf(width * sqrt(len(self.directions) / 2) / apart) if apart else 1.0
                if m * hit - CERTAINTY * sqrt(m * hit * (1 - hit)) >= least:
                    return scores
            low, high, width, step = down, up, width * WIDEN, 1


def best_rows(rows: np.ndarray, candidates: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(position in ``rows``, id, inner product) of the ``k`` best candidates of every row, ties to the smaller id.

    ``scores`` holds a row's inner products with all candidates, where -inf rules one out; rounding may differ within it.
    At least ``k`` candidates reach the k-th largest of the maxima of slices, and few others do, so nothing is sorted but these.
    """
    n = len(candidates)
    tops = np.maximum.reduceat(scores, np.arange(0, n, -(-n // (8 * k))), axis=1)
    least = np.partition(tops, -k, axis=1)[:, -k] if tops.shape[1] > k else np.full(len(rows), -np.inf)
    row, near = np.nonzero((scores >= (least - 1e-9 * np.abs(least))[:, None]) & (scores > -np.inf))
    exact = np.zeros(len(row))
    for start in range(0, len(row), 1 << 16):  # equal rows get equal scores, which a matrix product does not promise
        part = slice(start, start + (1 << 16))
        exact[part] = (candidates[near[part]] * rows[row[part]]).sum(axis=1)
    order = np.lexsort((ids[near], -exact, row))
    row, near, exact = row[order], near[order], exact[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], ids[near[first]], exact[first]


def nearest(queries: DataFrame, vectors: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products found for every query, ties to smaller vec_id.

    Both tables hold (vec_id, embedding); a vector is no neighbour of the query with its own id.  Every usable vector
    is indexed.  The search is approximate: only vectors that collide often enough with the query are verified, with
    the exact inner product in double precision.  Where the first queries of a tile had to verify more than a small share, as
    happens without near neighbours, the others are compared with all of it at once, which misses nothing and takes less time.  All vectors have equally many dimensions; rows
    that repeat a vec_id are separate vectors, none of which is a neighbour of that id.

    Vectors are indexed with those of similar norm: an index scales with its longest vector, and one that is much longer
    than the others would hide the differences between them.
    """
    columns = ["band", F.col("vec_id").alias("id"), "embedding"]
    banded = usable(vectors).withColumn("band", norm_band(F.col("embedding"))).select(columns)
    asked = usable(queries).drop("band").crossJoin(F.broadcast(banded.select("band").distinct())).select(columns)

    def search(table: pa.Table) -> pa.Table:
        own, ids = np.array(table.column("own")), np.array(table.column("id"))
        rows = matrix(table.column("embedding"))
        there, candidates = ids[~own], rows[~own]
        index, verified = CollisionIndex(candidates), 0
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]

        def keep(queries: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
            row, near, score = best_rows(rows, candidates, there, scores, k)
            found.append((queries[row], near, score))

        asked, asked_rows = ids[own], rows[own]
        for n in range(min(TRIED, len(asked))):
            scores = index.search(asked_rows[n], there == asked[n], k)
            verified += np.count_nonzero(scores > -np.inf)
            keep(asked[n : n + 1], asked_rows[n : n + 1], scores[None])
        together = verified > WORTHWHILE * TRIED * len(there)
        for start in range(TRIED, len(asked), 256):
            some, some_rows = asked[start : start + 256], asked_rows[start : start + 256]
            if together:
                scores = some_rows @ candidates.T
                scores[some[:, None] == there] = -np.inf
            else:
                scores = np.array([index.search(row, there == query, k) for query, row in zip(some, some_rows)])
            keep(some, some_rows, scores)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    # Tiles are small but take long, so they are dealt to a fixed number of tasks instead of being joined by their size.
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["band", "_a", "_b"]
    return (
        tiles(asked, banded, ["band"], 4 * TILE)
        .repartition(max(tasks, SPREAD), *keys)
        .groupBy(*keys)
        .applyInArrow(search, "query_id long, vec_id long, score double")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
