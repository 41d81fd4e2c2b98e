"""Find the documents that match each item of a set of texts best by their shared terms.

Every task keeps its documents in a prefix tree.  A document is the list of those of its terms that some item asks for, the
most frequent terms first, so documents of common words share the start of their path.  Each subtree knows how often its
terms occur in one document at most, and its least length penalty.  Both together bound the score of every document in it.
The search for an item goes down the most promising branch first and leaves out subtrees that cannot reach the worst
document found so far.  What it finds is the exact ranking.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import floor, log
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingsrec.llm.common import gathered, written

#: Letters and digits in ASCII and everything beyond ASCII make terms.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BEST = 10
#: Distinct terms, counted for each item, that are searched for at a time; more items take further passes.
ASKED = 1_000_000
#: Terms of documents in one tree, and documents in one leaf.
TREE, LEAF = 2_000_000, 256
#: Forks above a leaf.
DEPTH = 100


class Node(NamedTuple):
    """A subtree over the documents from ``first`` up to ``stop``; a leaf has no children."""

    first: int
    stop: int
    children: list[Node]
    terms: np.ndarray  # sorted
    most: np.ndarray  # the largest count of each term in one document
    penalty: int  # the least one


def gain(times: np.ndarray, penalty: np.ndarray | int) -> np.ndarray:
    """What a term that occurs so often adds to a score, before its weight."""
    return 1_000_000_000 * times // (1000 * times + 8 * penalty)


def maxima(terms: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms, sorted, and the largest count of each."""
    order = np.argsort(terms, kind="stable")
    terms, times = terms[order], times[order]
    first = np.flatnonzero(np.diff(terms, prepend=-1))
    return terms[first], np.maximum.reduceat(times, first) if len(first) else times


class Best(NamedTuple):
    """An item's best documents so far, highest score first."""

    scores: np.ndarray
    ids: np.ndarray


class Tree:
    """Documents in the order of their term lists, so that those below a node lie next to each other."""

    def __init__(self, ids: np.ndarray, penalties: np.ndarray, sizes: np.ndarray, terms: np.ndarray, times: np.ndarray):
        """Terms are numbered by falling frequency, and those of a document are sorted; ``sizes`` counts them."""
        starts = np.cumsum(sizes) - sizes
        lists = terms.astype(">u4").tobytes()
        order = sorted(range(len(ids)), key=lambda k: lists[4 * starts[k] : 4 * (starts[k] + sizes[k])])
        entries = gathered(starts[order], sizes[order])
        self.ids, self.penalties, self.sizes = ids[order], penalties[order], sizes[order]
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        self.terms, self.times = terms[entries], times[entries]
        self.gains = gain(self.times, np.repeat(self.penalties, self.sizes))
        self.root = self.node(0, len(ids), 0)

    def node(self, first: int, stop: int, shared: int, depth: int = 0) -> Node:
        """The subtree of documents that share their first ``shared`` terms."""
        children = []
        if stop - first > LEAF:
            a, b = (self.terms[self.starts[k] : self.starts[k + 1]] for k in (first, stop - 1))
            n = min(len(a), len(b))
            differ = np.flatnonzero(a[shared:n] != b[shared:n])
            if depth == DEPTH or len(a) == len(b) and not len(differ):  # equal lists, however many
                children = [self.node(k, min(k + LEAF, stop), shared) for k in range(first, stop, LEAF)]
            else:
                shared = shared + int(differ[0]) if len(differ) else n
                following = self.terms[np.minimum(self.starts[first:stop] + shared, len(self.terms) - 1)]
                following = np.where(self.sizes[first:stop] == shared, -1, following)  # lists that end here come first
                parting = (first + np.flatnonzero(np.diff(following)) + 1).tolist()
                for start, end in zip([first, *parting], [*parting, stop]):
                    if end - first > LEAF and start > first:  # small neighbours share a leaf
                        children.append(self.node(first, start, shared))
                        first = start
                    if end - first > LEAF:
                        children.append(self.node(first, end, shared, depth + 1))
                        first = end
                if first < stop:
                    children.append(self.node(first, stop, shared))
                first = children[0].first
        if children:
            terms, most = maxima(np.concatenate([c.terms for c in children]), np.concatenate([c.most for c in children]))
        else:
            entries = slice(self.starts[first], self.starts[stop])
            terms, most = maxima(self.terms[entries], self.times[entries])
        return Node(first, stop, children, terms, most, int(self.penalties[first:stop].min()))

    def search(self, terms: np.ndarray, weights: np.ndarray, every: np.ndarray, best: Best, k: int) -> Best:
        """``best`` of an item after this tree.  ``every`` holds the weight of all terms, 0 for those the item lacks."""

        def bound(node: Node) -> int:
            at = np.minimum(np.searchsorted(node.terms, terms), len(node.terms) - 1)
            held = node.terms[at] == terms
            return int((weights[held] * gain(node.most[at[held]], node.penalty)).sum())

        left = [(bound(self.root), self.root)]
        while left:
            limit, node = left.pop()
            least = max(1, int(best.scores[-1]) if len(best.scores) == k else 1)
            if limit < least:
                continue
            if node.children:
                left += sorted(((bound(child), child) for child in node.children), key=lambda x: x[0])  # the best is next
                continue
            start, stop = self.starts[node.first], self.starts[node.stop]
            sums = np.concatenate([[0], np.cumsum(every[self.terms[start:stop]] * self.gains[start:stop])])
            scores = np.diff(sums[self.starts[node.first : node.stop + 1] - start])
            good = np.flatnonzero(scores >= least)
            scores = np.concatenate([best.scores, scores[good]])
            ids = np.concatenate([best.ids, self.ids[node.first + good]])
            order = np.lexsort((ids, -scores))[:k]
            best = Best(scores[order], ids[order])
        return best


def terms_of(texts: pa.Array) -> Iterator[list[str]]:
    find = re.compile(TERM).findall
    return map(find, pc.ascii_lower(pc.fill_null(texts, "")).to_pylist())


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, term, times) of ``items`` (item_id, text)."""
    text = F.translate("text", ascii_uppercase, ascii_lowercase)
    return items.select("item_id", F.explode(F.regexp_extract_all(text, F.lit(TERM), F.lit(0))).alias("term")).groupBy(
        "item_id", "term"
    ).agg(F.count("*").alias("times"))


def best_documents(items: DataFrame, docs: DataFrame, k: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents with the highest score above 0 for every item.

    A term weighs the more the fewer documents have it, and counts less the longer a document is; equal scores go by
    doc_id.  An item's terms count as often as they occur, and rows that repeat an item_id make one item.  Null texts have
    no terms.  Documents, with integer ids, may repeat one and are then ranked each; those without an id are left out.
    Items are searched for together, up to about a million terms in one pass over the documents.
    """
    asked = written(item_terms(items), "asked")
    passes = -(-asked.count() // ASKED) or 1
    share = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    found = [ranked(asked.where(share == n), docs, k) for n in range(passes)]
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (
        reduce(DataFrame.union, found)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("item_id", "rank", "doc_id", "score")
    )


def ranked(asked: DataFrame, docs: DataFrame, k: int) -> DataFrame:
    """(item_id, doc_id, score): the best documents of every task for the items of ``asked`` (item_id, term, times)."""
    spark = docs.sparkSession
    rows = asked.orderBy("item_id").toArrow().combine_chunks()
    vocabulary = pc.unique(rows.column("term")).to_pylist()
    shared = spark.sparkContext.broadcast({term: n for n, term in enumerate(vocabulary)})

    def restrict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every document's length in terms, and how often it has those asked for."""
        known = shared.value
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                lengths, counts = [], []
                for found in terms_of(part.column(1)):
                    lengths.append(len(found))
                    counts.append(Counter(map(known.get, found)))
                    counts[-1].pop(None, None)
                lists = [pa.array(map(list, x), pa.list_(pa.int64())) for x in (counts, map(Counter.values, counts))]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(lengths, pa.int64()), *lists], ["doc_id", "n", "terms", "times"])

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    vectors = texts.mapInArrow(restrict, "doc_id long, n long, terms array<long>, times array<long>").where("n > 0")
    vectors = written(vectors, "term-vectors")
    n_docs, n_terms = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    counted = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holding[counted.column("term").to_numpy()] = counted.column("count").to_numpy()

    # Number the terms anew, by falling frequency.
    by_frequency = np.argsort(-holding, kind="stable")
    number = np.empty_like(by_frequency)
    number[by_frequency] = np.arange(len(number))
    weight = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * df + 1))) for df in holding[by_frequency].tolist()], np.int64)
    item_ids = rows.column("item_id").to_pylist()
    terms = number[pc.index_in(rows.column("term"), pa.array(vocabulary, pa.string())).to_numpy()]
    starts = [0, *(n for n in range(1, len(item_ids)) if item_ids[n] != item_ids[n - 1]), len(item_ids)]
    names = [item_ids[start] for start in starts[:-1] if item_ids]
    plan = spark.sparkContext.broadcast((starts, terms, rows.column("times").to_numpy() * weight[terms], number))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, terms, weights, number = plan.value
        best = [Best(np.zeros(0, np.int64), np.zeros(0, np.int64))] * (len(starts) - 1)
        every = np.zeros(len(number), np.int64)
        for tree in trees(batches, number, n_docs, n_terms):
            for item, (start, stop) in enumerate(zip(starts, starts[1:])):
                every[terms[start:stop]] = weights[start:stop]
                best[item] = tree.search(terms[start:stop], weights[start:stop], every, best[item], k)
                every[terms[start:stop]] = 0
        sizes = [len(b.ids) for b in best]
        columns = np.repeat(np.arange(len(best)), sizes), *(np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*((b.ids, b.scores) for b in best)))
        if best:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "doc_id", "score"])

    found = vectors.where("size(terms) > 0").mapInArrow(search, "item long, doc_id long, score long")
    named = spark.createDataFrame(list(enumerate(names)), T.StructType([T.StructField("item", T.LongType()), asked.schema["item_id"]]))
    return found.join(F.broadcast(named), "item").select("item_id", "doc_id", "score")


def trees(batches: Iterator[pa.RecordBatch], number: np.ndarray, n_docs: int, n_terms: int) -> Iterator[Tree]:
    """Trees of a task's documents, each over so many that their term lists hold TREE entries."""
    held, entries = [], 0
    for batch in batches:
        held.append(batch)
        entries += len(batch.column("terms").flatten())
        if entries >= TREE:
            yield planted(held, number, n_docs, n_terms)
            held, entries = [], 0
    if entries:
        yield planted(held, number, n_docs, n_terms)


def planted(batches: list[pa.RecordBatch], number: np.ndarray, n_docs: int, n_terms: int) -> Tree:
    table = pa.Table.from_batches(batches).combine_chunks()
    ids, n = (table.column(c).to_numpy() for c in ("doc_id", "n"))
    terms, times = (table.column(c).combine_chunks().flatten().to_numpy() for c in ("terms", "times"))
    sizes = pc.list_value_length(table.column("terms")).to_numpy().astype(np.int64)
    order = np.lexsort((number[terms], np.repeat(np.arange(len(ids)), sizes)))
    return Tree(ids, 25 + 75 * n * n_docs // n_terms, sizes, number[terms][order], times[order])
