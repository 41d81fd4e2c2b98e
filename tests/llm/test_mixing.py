"""The weighted mix against a plain reckoning of the shared level."""

import pytest
from pyspark.sql import functions as F

from ratingsrec.llm import mixing


def shared_level(sizes: dict, budget: float = 1.5, epochs: int = 2) -> dict:
    """Targets by raising the level source by source until nothing is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    left, full = budget * sum(sizes.values()), {}
    while True:
        rest = [s for s in names if s not in full]
        level = left / sum(weight[s] for s in rest) if rest else 0
        over = [s for s in rest if level * weight[s] > epochs * sizes[s]]
        if not over:
            return full | {s: level * weight[s] for s in rest}
        for s in over:
            full[s] = epochs * sizes[s]
            left -= full[s]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, " ".join(["word"] * (i * 7 % 40)), ["a", "b", "c", None, "é"][min(i % 9, 4)]) for i in range(300)]
    rows += [(1000, None, "a"), (1001, "", "b"), (1002, "\t one word \n", "tiny"), (1003, "x " * 5000, "c")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))


def test_targets_and_taken_words(docs):
    rows = mixing.schedule(docs).collect()
    again = mixing.schedule(docs.repartition(5)).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, again), key=str)
    source = {r.doc_id: r.source for r in docs.collect()}
    size, taken, target = {}, {}, {}
    for r in rows:
        s = source[r.doc_id]
        size[s] = size.get(s, 0) + r["size"] * (r.epoch == 0)
        taken[s] = taken.get(s, 0) + r.taken
        target[s] = r.target
        assert 0 <= r.taken <= r["size"]
        assert r.source_size >= r["size"]
    want = shared_level(size)
    assert size["tiny"] == 1
    for s in want:
        assert target[s] == pytest.approx(want[s])
        assert abs(taken[s] - want[s]) <= 1


def test_mixed_documents_interleave_and_keep_columns(docs):
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    words = sum(len(r.text.split()) for r in rows)
    total = sum(r["size"] for r in mixing.schedule(docs).collect() if r.epoch == 0)
    assert words == pytest.approx(1.5 * total, abs=10)
    first = rows[: len(rows) // 4]
    assert {r.source for r in first} >= {"a", "b", None, "é"}


def test_empty_table(docs):
    assert mixing.schedule(docs.where("false")).count() == 0
    assert mixing.mix(docs.where("false")).count() == 0


def test_texts_without_words(docs):
    assert {r.taken for r in mixing.schedule(docs.where("doc_id in (1000, 1001)")).collect()} == {0}


def test_words_go_in_the_order_of_finish_times(docs):
    """Replays the queues one document at a time."""
    rows = mixing.schedule(docs).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    position, sent = 0, dict.fromkeys(source.values(), 0)
    for r in sorted((r for r in rows if r.taken), key=lambda r: r.position):
        s = source[r.doc_id]
        sent[s] += r.taken
        assert r.position == position
        assert r.finish == pytest.approx(sent[s] / r.target)
        position += r.taken
    times = [r.finish for r in sorted((r for r in rows if r.taken), key=lambda r: r.position)]
    assert times == sorted(times) and times[-1] <= 1.001
    assert position == pytest.approx(sum({source[r.doc_id]: r.target for r in rows}.values()), abs=1)
