"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from ratingsrec.llm import lexical


def terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]


def brute_force(items, docs, k=10):
    counts = [(i, Counter(terms(text))) for i, text in docs if i is not None and terms(text)]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    asked = {}
    for i, text in items:
        asked.setdefault(i, []).extend(terms(text))
    want = set()
    for item, words in asked.items():
        scores = []
        for i, c in counts:
            m = 100 - 75 + 75 * c.total() * n_docs // n_terms
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in words if t in c)
            scores += [(-score, i)] if score > 0 else []
        want |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return want


@pytest.mark.parametrize("seed, leaf", [(1, 4), (2, 4), (3, 256)])
def test_same_ranking_as_brute_force(spark, monkeypatch, seed, leaf):
    monkeypatch.setattr(lexical, "LEAF", leaf)
    monkeypatch.setattr(lexical, "TREE", 2000)
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(60)] + ["É", "é", "漢字", "A1"]
    draw = lambda n: " ,".join(words[min(int(rng.expovariate(1 / 12)), len(words) - 1)] for _ in range(n))
    docs = [(k, draw(int(rng.expovariate(1 / 20)))) for k in range(600)]
    docs += [(1000 + k, docs[7][1]) for k in range(40)] + [(2000, None), (2001, ""), (2002, " .-"), (None, "w1"), (2003, "w50 " * 5000)]
    items = [(k, draw(8)) for k in range(25)] + [(25, None), (26, "unseen"), (27, "W3 w3 w3"), (27, "w9"), (None, "w5 w6")]
    table = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, terms string").repartition(3)
    got = lexical.best_documents(spark.createDataFrame(items, "item_id long, text string"), table).collect()
    assert {tuple(r) for r in got} == brute_force(items, docs)
    assert len(got) == len(set(got))


def test_more_items_than_one_pass_takes(spark, monkeypatch):
    monkeypatch.setattr(lexical, "ASKED", 5)
    docs = [(k, f"common t{k % 7} t{k % 5}") for k in range(50)]
    items = [(k, f"t{k} common t3") for k in range(7)]
    schema = "doc_id long, text string"
    got = lexical.best_documents(spark.createDataFrame(items, "item_id long, text string"), spark.createDataFrame(docs, schema))
    assert {tuple(r) for r in got.collect()} == brute_force(items, docs)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical.best_documents(some, docs).count() == 0
    assert lexical.best_documents(items, some.withColumnRenamed("item_id", "doc_id")).count() == 0


def test_subtrees_are_left_out(monkeypatch):
    """An item whose best documents lie in one branch does not visit the leaves of the others."""
    monkeypatch.setattr(lexical, "LEAF", 32)
    rng = np.random.default_rng(1)
    sizes = np.full(5000, 6)
    terms = np.sort(rng.permuted(np.tile(np.arange(200), (5000, 1)), axis=1)[:, :6], axis=1).ravel()
    tree = lexical.Tree(np.arange(5000), np.full(5000, 100), sizes, terms, np.ones(30_000, np.int64))
    wanted, weights = terms[:6].copy(), np.full(6, 1000)
    every = np.zeros(200, np.int64)
    every[wanted] = weights
    asked = []
    gains = tree.gains
    tree.gains = type("Watched", (), {"__getitem__": lambda _, part: asked.append(part.stop - part.start) or gains[part]})()
    none = lexical.Best(np.zeros(0, np.int64), np.zeros(0, np.int64))
    best = tree.search(wanted, weights, every, none, 1)
    assert best.scores[0] == 6 * 1000 * (1_000_000_000 // 1800)
    assert sum(asked) < 15_000
