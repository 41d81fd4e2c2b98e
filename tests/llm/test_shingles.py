"""Shingle joins against comparing all pairs."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingsrec.llm import shingles


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def components(sets):
    """Smallest reachable id by comparing every pair."""
    root = {i: i for i in sets}
    find = lambda i: i if root[i] == i else find(root[i])
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in sets}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return words


def corpus(seed):
    rng = random.Random(seed)
    fresh = lambda n: [f"w{rng.randrange(10**5)}" for _ in range(n)]
    passage, docs = fresh(60), []
    for n in (4, 5, 6, 8, 12, 30, 60, 150, 400):
        base = fresh(n)
        docs += [edited(rng, base, rng.choice([0, 0, 1, 1, 2, 3, n // 50, n // 25])) for _ in range(14)]
    docs += [fresh(rng.randrange(5, 60)) + passage + fresh(rng.randrange(5, 60)) for _ in range(40)]
    docs += [edited(rng, passage, rng.randrange(3)) for _ in range(25)]
    rng.shuffle(docs)
    return [" ".join(d).upper() if k % 7 == 0 else "\n".join(d) for k, d in enumerate(docs)] + [None, "", " \t", "a", "A", "a b"]


@pytest.mark.parametrize("least", [3, 20])
def test_components_match_all_pairs(spark, monkeypatch, least):
    monkeypatch.setattr(shingles, "LEAST", least)
    texts = corpus(least)
    df = spark.createDataFrame([(3 * i, t) for i, t in enumerate(texts)], "doc_id long, text string").withColumn("n", F.lit("clash"))
    sets = {3 * i: plain_set(t) for i, t in enumerate(texts)}
    got = {r.doc_id: r for r in shingles.similar_documents(df.repartition(3)).collect()}
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert {i: r.component_id for i, r in got.items()} == components(sets)


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(1)
    for _ in range(3000):
        n = int(rng.integers(1, 300))
        a = np.unique(rng.integers(0, 2**63, n).astype(np.uint64))
        gone = int(rng.integers(0, n // 4 + 1))
        b = np.unique(np.concatenate([rng.permutation(a)[gone:], rng.integers(0, 2**63, int(rng.integers(0, n // 5 + 1))).astype(np.uint64)]))
        frequent = np.sort(rng.permutation(np.union1d(a, b))[: int(rng.integers(0, 2 * n))])
        both = len(np.intersect1d(a, b))
        if 100 * both >= 80 * len(np.union1d(a, b)):
            (x, most_x, p), (y, most_y, q) = shingles.signatures(a, frequent), shingles.signatures(b, frequent)
            needed = -(-80 * (len(a) + len(b)) // 180)
            shared = len(np.intersect1d(x[most_x >= needed], y[most_y >= needed]))
            assert shared >= max(1, min(p - len(a), q - len(b)) + both)


def test_empty_and_repeated(spark):
    df = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (1, None), (2, "A B C D E F")], "doc_id long, text string")
    assert sorted(map(tuple, shingles.similar_documents(df).collect())) == [(1, 2, 1), (2, 2, 1)]
    assert shingles.similar_documents(df.where("false")).count() == 0
