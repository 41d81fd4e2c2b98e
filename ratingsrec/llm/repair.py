"""Repair the turn structure of conversations with the cheapest edits.

A whole conversation has at most one system turn, at its start, and then pairs of a user and an assistant turn, or no turn at
all.  A dynamic program over the turns finds the edits that lead there.  It keeps one survivor for each state that the output
may be in: the cheapest edits so far, and of equally cheap ones those whose letters come first.  The survivors' edits form a
tree that counts how many successors each node has.  Once all survivors descend from one node, everything up to it is decided
and leaves the tree, so only undecided turns are held, however long a conversation is.

Long conversations are spread over tasks.  A task solves its part for every state in which the part may begin; joining the
parts of a conversation then picks the cheapest way through them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingsrec.llm.common import SPACES, written

#: What the output so far is: empty, a system turn, with an open pair, or complete.
EMPTY, SYSTEM, OPEN, WHOLE = range(4)
STATES = range(4)
#: Cost of edits.  Each has a letter: (D)elete, (I)nsert, (K)eep, (R)erole; J inserts and S reroles to an assistant turn.
INSERT, REROLE, DELETE, TRUNCATED = 2, 2, 3, 1
USER_AFTER, ASSISTANT_AFTER = (EMPTY, SYSTEM, WHOLE), (OPEN,)
#: DETOUR[x][y] is the most it costs to go on from state y as if it were state x.
DETOUR = ((0, 4, 5, 3), (0, 0, 2, 0), (2, 2, 0, 2), (0, 4, 2, 0))
#: Cheapest inserts that complete a conversation.
ENDINGS = {EMPTY: (0, ""), SYSTEM: (2 * INSERT, "IJ"), OPEN: (INSERT, "J"), WHOLE: (0, "")}
INITIALS = "suax"
LEGAL = ("su", "ua", "au")
Move = tuple[int, str]  # cost, letters


def turn_moves(initial: str, fault: str | None) -> list[dict[int, Move]]:
    """For every state, the states after a turn with the cheapest inserts and edit that lead there."""
    extra = TRUNCATED if fault == "truncated" else 0
    edits = [(state, state, DELETE, "D") for state in STATES]
    if fault not in ("blank", "duplicate"):
        edits += [(EMPTY, SYSTEM, extra, "K")] if initial == "s" else []
        for before, after, kept, letter in ((USER_AFTER, OPEN, "u", "R"), (ASSISTANT_AFTER, WHOLE, "a", "S")):
            edits += [(state, after, REROLE + extra, letter) for state in before]
            edits += [(state, after, extra, "K") for state in before if initial == kept]
    moves: list[dict[int, Move]] = []
    for state in STATES:
        ways = [(state, 0, "")]
        for _ in range(2):  # two inserts reach every state that inserts can reach
            at, cost, letters = ways[-1]
            ways.append((WHOLE, cost + INSERT, letters + "J") if at == OPEN else (OPEN, cost + INSERT, letters + "I"))
        found: dict[int, Move] = {}
        for (at, cost, letters), (before, after, more, letter) in product(ways, edits):
            if at == before:
                found[after] = min(found.get(after, (99, "")), (cost + more, letters + letter))
        moves.append(found)
    return moves


FAULTS = (None, "truncated", "duplicate", "blank")
MOVES = {(i, f): turn_moves(i, f) for i in INITIALS for f in FAULTS}


class Node:
    """The letters of one turn's edits, and how many next turns build on them."""

    __slots__ = ("letters", "parent", "uses")

    def __init__(self, letters: str, parent: Node | None):
        self.letters, self.parent, self.uses = letters, parent, 0


class Survivors:
    """The best edits for each state after the turns so far, from one state at the beginning."""

    def __init__(self, start: int):
        self.root = Node("", None)
        self.ends = {start: (0, self.root)}
        self.decided: list[str] = []

    def comes_first(self, a: Node, b: Node, x: str, y: str) -> bool:
        """Whether the edits up to ``a`` and then ``x`` sort before those up to ``b`` and then ``y``."""
        while a is not b:  # equally deep, so they reach their common ancestor together
            x, y = a.letters + x, b.letters + y
            a, b = a.parent, b.parent
        return x < y

    def add(self, moves: list[dict[int, Move]]) -> None:
        best: dict[int, tuple[int, Node, str]] = {}
        for state, (cost, node) in self.ends.items():
            for after, (more, letters) in moves[state].items():
                known = best.get(after)
                if not known or cost + more < known[0] or cost + more == known[0] and self.comes_first(node, known[1], letters, known[2]):
                    best[after] = cost + more, node, letters
        before, self.ends = self.ends, {}
        for state, (cost, parent, letters) in best.items():
            if all(cost <= other[0] + DETOUR[state][y] for y, other in best.items()):
                parent.uses += 1
                self.ends[state] = cost, Node(letters, parent)
        for _, node in before.values():
            while not node.uses and node.parent:
                node = node.parent
                node.uses -= 1
        if self.root.uses == 1:
            self.decide()

    def decide(self) -> None:
        """Move the root to the last node that all survivors descend from."""
        _, node = next(iter(self.ends.values()))
        path = []
        while node is not self.root:
            path.append(node)
            node = node.parent
        while self.root.uses == 1:
            self.root = path.pop()
            self.decided.append(self.root.letters)
        self.root.parent = None

    def results(self) -> Iterator[tuple[int, int, str]]:
        """(state, cost, letters) of every survivor."""
        for state, (cost, node) in self.ends.items():
            open_letters = []
            while node is not self.root:
                open_letters.append(node.letters)
                node = node.parent
            yield state, cost, "".join(self.decided + open_letters[::-1])


def id_field(table: DataFrame) -> pa.Field:
    """The Arrow field of conv_id, a whole number or a string."""
    kinds = {"bigint": pa.int64(), "int": pa.int32()}
    return pa.field("conv_id", kinds.get(table.schema["conv_id"].dataType.simpleString(), pa.string()))


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 5000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def ordered(conversations: DataFrame) -> DataFrame:
    """``conversations`` (conv_id, turn, role, text) with ``place``, which rises with the conversation and the turn.

    Null turns come first, and equal turns go by role and text.  A null role or text counts as empty.  Long conversations
    cover several ranges, which differ in the upper bits of ``place``; the lower ones count a range's rows from 0.
    """
    by_turn = ["conv_id", "turn", "role", "text"]
    rows = conversations.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    ranges = rows.repartitionByRange(*by_turn).sortWithinPartitions(*by_turn)
    return written(ranges.withColumn("place", F.monotonically_increasing_id()), "turns")


def with_faults(turns: DataFrame) -> DataFrame:
    """(conv_id, place, initial, fault) of ordered turns: the first of these faults, or null.

    blank: no text.  duplicate: an earlier turn has the same role and text.  truncated: the text does not end a sentence.
    """
    conv = F.coalesce(F.col("conv_id").cast("string"), F.lit("\0"))
    said = turns.select(
        "conv_id", "place", F.substring("role", 1, 1).alias("initial"), F.md5(F.concat_ws("\0", conv, "role", "text")).alias("said"),
        (~F.col("text").rlike(f"[^{SPACES}]")).alias("blank"), F.col("text").rlike(rf"[.!?][{SPACES}]*\z").alias("ended"),
    )
    repeated = said.groupBy("said").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    fault = F.when(F.col("blank"), "blank").when(F.col("place") > F.col("first"), "duplicate").when(~F.col("ended"), "truncated")
    return said.join(repeated, "said", "left").select("conv_id", "place", "initial", fault.alias("fault"))


def cheapest_edits(faults: DataFrame) -> DataFrame:
    """(conv_id, cost, illegal, parts) for rows of ``with_faults``: the edits of every conversation.

    ``parts`` lists (place, letters) for each range of the conversation: its first place, and the letters of its edits.
    ``illegal`` counts neighbours whose roles do not follow each other.
    """
    kind = faults.schema["conv_id"].dataType.simpleString()
    columns = [("place", pa.int64()), ("begin", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("letters", pa.string())]
    pieces = pa.schema([id_field(faults), *(pa.field(*c) for c in [*columns, ("first", pa.string()), ("last", pa.string()), ("illegal", pa.int64())])])
    part = pa.list_(pa.struct([("place", pa.int64()), ("letters", pa.string())]))
    whole = pa.schema([id_field(faults), pa.field("cost", pa.int64()), pa.field("illegal", pa.int64()), pa.field("parts", part)])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solved():
            for (conv, _), turns in groupby(rows_of(batches), key=lambda r: (r[0], r[1] >> 33)):
                runs, illegal, last = None, 0, None
                for _, place, initial, fault in turns:
                    if not runs:  # only the first conversation of a range may have begun before it
                        first, begin = initial, place
                        runs = {s: Survivors(s) for s in (STATES if not place & (1 << 33) - 1 else (EMPTY,))}
                    illegal += last is not None and last + initial not in LEGAL
                    last = initial
                    moves = MOVES[initial if initial and initial in INITIALS else "x", fault]
                    for run in runs.values():
                        run.add(moves)
                for start, run in runs.items():
                    for end, cost, letters in run.results():
                        yield conv, begin, start, end, cost, letters, first, last, illegal

        return in_batches(solved(), pieces, 500)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def joined():
            for conv, ways in groupby(rows_of(batches), key=lambda r: r[0]):
                ends, illegal, last = {EMPTY: (0, [])}, 0, None
                for place, same in groupby(ways, key=lambda r: r[1]):
                    after = {}
                    for _, _, start, end, cost, letters, first, final, inside in same:
                        if start in ends:
                            way = ends[start][0] + cost, [*ends[start][1], (place, letters)]
                            after[end] = min(after.get(end, way), way)
                    illegal += inside + (last is not None and last + first not in LEGAL)
                    ends, last = after, final
                cost, parts = min(
                    (cost + ENDINGS[end][0], [*parts[:-1], (parts[-1][0], parts[-1][1] + ENDINGS[end][1])])
                    for end, (cost, parts) in ends.items()
                )
                yield conv, cost, illegal, [{"place": place, "letters": letters} for place, letters in parts]

        return in_batches(joined(), whole, 500)

    ranges = faults.repartition("conv_id", F.shiftright("place", 33)).sortWithinPartitions("place")
    found = ranges.mapInArrow(
        solve, f"conv_id {kind}, place long, begin int, end int, cost long, letters string, first string, last string, illegal long"
    )
    return found.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(
        join, f"conv_id {kind}, cost long, illegal long, parts array<struct<place: long, letters: string>>"
    )


def audit(parts: Column) -> Column:
    """The initials of all edits of a conversation, in order."""
    return F.translate(F.array_join(F.transform(parts, lambda p: p["letters"]), ""), "JS", "IR")


def repaired(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """(conv_id, place, nth, role, text): the turns after ``edits``, in the order of place and nth."""
    each = edits.select(F.explode("parts").alias("part")).select(
        "part.place", F.posexplode(F.regexp_extract_all("part.letters", F.lit("[IJ]*[DKRS](?:[IJ]+$)?"), F.lit(0)))
    )
    letters = each.select((F.col("place") + F.col("pos")).alias("place"), F.col("col").alias("letters"))
    letters = letters.where("letters <> 'D'")
    added = turns.join(letters, "place").select("*", F.posexplode(F.split("letters", "")).alias("nth", "letter"))
    role = F.when(F.col("letter") == "K", F.col("role")).when(F.col("letter").isin("I", "R"), "user").otherwise("assistant")
    text = F.when(F.col("letter").isin("I", "J"), "").otherwise(F.col("text"))
    return added.where("letter not in ('', 'D')").select("conv_id", "place", "nth", role.alias("role"), text.alias("text"))


def digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256): the digest of a conversation's repaired turns, as lines of role, colon and text.

    The turns pass through one at a time, so a conversation may be longer than a task's memory.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digested():
            for conv, lines in groupby(rows_of(batches), key=lambda r: r[0]):
                found, between = hashlib.sha256(), ""
                for _, _, _, role, text in lines:
                    found.update(f"{between}{role}:{text}".encode())
                    between = "\n"
                yield conv, found.hexdigest()

        return in_batches(digested(), schema)

    schema = pa.schema([id_field(turns), ("sha256", pa.string())])
    rows = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "nth")
    return rows.select("conv_id", "place", "nth", "role", "text").mapInArrow(digest, f"conv_id {kind}, sha256 string")
