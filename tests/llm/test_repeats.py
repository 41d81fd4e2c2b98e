"""Repeat removal against looking up every string."""

import random

import numpy as np
from pyspark.sql import functions as F

from ratingsrec.llm import repeats


def plain(texts):
    """Remove what is covered by a 100-byte string seen before, reading all texts in order."""
    seen, out = set(), {}
    for doc, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - 99):
            string = data[start : start + 100]
            if string in seen:
                gone[start : start + 100] = b"\1" * 100
            seen.add(string)
        runs = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(gone)))
        out[doc] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    return out


def corpus():
    rng = random.Random(8)
    fresh = lambda n: "".join(rng.choices("abcdefgh é\n", k=n))
    passages, texts = [fresh(n) for n in (90, 99, 100, 101, 130, 400)], [None, "", "x" * 99, "x" * 300, "ab" * 700]
    for _ in range(60):
        texts.append("".join(fresh(rng.randrange(80)) + rng.choice(passages)[rng.randrange(40) :] for _ in range(rng.randrange(1, 6))))
    base = fresh(900)
    for _ in range(40):
        cut = rng.randrange(900)
        texts.append(base[:cut] + fresh(rng.randrange(4)) + base[cut + rng.randrange(3) :])
    texts += [base] * 10 + [fresh(3000)]
    rng.shuffle(texts)
    return {5 * i: t for i, t in enumerate(texts)}


def test_removes_exactly_what_occurs_earlier(spark, monkeypatch):
    monkeypatch.setattr(repeats, "AT_ONCE", 300)
    texts = corpus()
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("first", F.lit("clash"))
    got = {r[0]: (*r[1:4], bytes(r[4])) for r in repeats.remove_repeats(df.repartition(4)).collect()}
    want = plain(texts)
    assert got.keys() == want.keys()
    assert [d for d in want if got[d] != want[d]] == []


def test_common_lines_spread_over_many_anchors(spark, monkeypatch):
    monkeypatch.setattr(repeats, "AT_ONCE", 40)
    rng = random.Random(3)
    fresh = lambda n: "".join(rng.choices("abcdefgh é\n", k=n))
    lines = [fresh(n) for n in (45, 70, 88, 98, 130)]
    texts = {i: fresh(rng.randrange(90, 120)) + lines[i % 5] + fresh(rng.randrange(90, 120)) for i in range(600)}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    sizes = [r["count"] for r in repeats.shared_segments(df).where("text is not null").groupBy("gram").count().collect()]
    assert max(sizes) <= 40
    got = {r[0]: (*r[1:4], bytes(r[4])) for r in repeats.remove_repeats(df).collect()}
    assert got == plain(texts)


def test_groups_are_equal_strings():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2, (4000, 9)).astype(np.uint64)
    keys[:, :3] = 7
    group = repeats.deep_shallow(keys)
    _, want = np.unique(keys, axis=0, return_inverse=True)
    pairs = set(zip(group.tolist(), want.ravel().tolist()))
    assert len(pairs) == len(set(group.tolist())) == len(set(want.ravel().tolist()))


def test_repeated_ids_and_no_rows(spark):
    df = spark.createDataFrame([(1, "y" * 50 + "z" * 60), (1, "y" * 50 + "z" * 60)], "doc_id int, text string")
    assert [r.n_removed for r in repeats.remove_repeats(df).collect()] == [0, 0]
    assert repeats.remove_repeats(df.where("false")).count() == 0
