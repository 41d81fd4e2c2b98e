"""Conversation repair against trying all edits.  All turns here are made up for the tests."""

import hashlib
import random
import re
from contextlib import contextmanager

import pytest

from ratingsrec.llm import queries, repair

SCHEMA = "conv_id long, turn long, role string, text string"


@contextmanager
def settings(spark, partitions):
    """So many ranges, however small."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def first_faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        said = text.strip("\t\n\v\f\r ")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated"
        seen.add((role, text))
        found.append(fault)
    return found


def all_edits(turns, faults):
    """Every (cost, audit, repaired lines) that gives a legal conversation with at most two inserts in a row."""
    def extend(k, inserts, cost, audit, lines):
        roles = "".join(line[0] if line[0] in "sua" else "x" for line in lines)
        if not re.match(r"s?(ua)*u?$", roles) or cost > 3 * len(turns):
            return
        if k == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            yield cost, audit, lines
        if inserts < 2:
            for role in ("user", "assistant"):
                yield from extend(k, inserts + 1, cost + 2, audit + "I", [*lines, role + ":"])
        if k < len(turns):
            _, role, text = turns[k]
            yield from extend(k + 1, 0, cost + 3, audit + "D", lines)
            if faults[k] not in ("blank", "duplicate"):
                more = faults[k] == "truncated"
                yield from extend(k + 1, 0, cost + more, audit + "K", [*lines, f"{role}:{text}"] if role else [*lines, "x"])
                for new in ("user", "assistant"):
                    yield from extend(k + 1, 0, cost + 2 + more, audit + "R", [*lines, f"{new}:{text}"])
    return extend(0, 0, 0, "", [])


def expected(turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    faults = first_faults(turns)
    cost, audit, lines = min(all_edits(turns, faults), key=lambda x: x[:2])
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.mark.parametrize("ranges", ["8", "37"])
def test_same_edits_as_trying_all(spark, ranges):
    rng = random.Random(ranges)
    said = {}
    for conv in range(250):
        roles = ["user", "assistant"] * 3 + ["system", "", "tool"]
        turn = lambda: (rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(["a.", "b", " ", "c!\n", "d?", ""]))
        said[conv] = [turn() for _ in range(rng.randint(1, 5))]
    rows = [(c, *t) for c, turns in said.items() for t in turns]
    rng.shuffle(rows)
    with settings(spark, ranges):
        ids = spark.createDataFrame([(c,) for c in [*said, 999]], "conv_id long")
        got = {r.conv_id: tuple(r)[1:] for r in queries.repair_digests(spark.createDataFrame(rows, SCHEMA), ids).collect()}
    assert got.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {c: expected(turns) for c, turns in said.items()}


def test_a_long_conversation_spread_over_tasks(spark):
    """Alternating turns with one fault; every range but the first begins inside the conversation."""
    rows = [(1, k, ("user", "assistant")[k % 2], f"turn {k}.") for k in range(6000) if k != 2501]
    table = spark.createDataFrame(rows, SCHEMA)
    with settings(spark, "8"):
        turns = repair.ordered(table)
    assert turns.selectExpr("count(distinct shiftright(place, 33))").first()[0] > 1
    (found,) = repair.cheapest_edits(repair.with_faults(turns)).collect()
    assert found.cost == 2 and found.illegal == 1
    letters = "".join(p.letters for p in found.parts)
    assert letters == "K" * 2501 + "J" + "K" * 3498


def test_decided_turns_leave_the_tree():
    run = repair.Survivors(repair.EMPTY)
    for k in range(1000):
        run.add(repair.MOVES["ua"[k % 2], None if k % 7 else "truncated"])
        held, node = set(), None
        for _, node in run.ends.values():
            while node:
                held.add(id(node))
                node = node.parent
        assert len(held) < 12
    assert dict((end, letters) for end, _, letters in run.results())[repair.WHOLE] == "K" * 1000


def test_empty_table_and_unfit_ids(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert queries.repair_digests(none, none).count() == 0
    rows = [(None, 0, "user", "a."), ("x", None, None, None)]
    table = spark.createDataFrame(rows, "conv_id string, turn long, role string, text string")
    edits = {r.conv_id: r.cost for r in repair.cheapest_edits(repair.with_faults(repair.ordered(table))).collect()}
    assert edits == {None: 2, "x": 3}
