"""Remove byte strings that occur earlier in the corpus, by sorting suffixes.

A string of 100 bytes is repeated if a suffix that starts earlier begins with it.  Suffixes are only sorted where a repeat
is possible.  Every window of 64 consecutive 37-byte grams, which is what 100 bytes hold, elects the gram with the
smallest hash as its anchor.  Equal strings elect equal anchors, so a start whose anchor occurs once in the corpus is not
repeated, and the others are compared among those of the same anchor.  Consecutive starts with one anchor make a segment.
Where too many segments share an anchor, such as a line that most documents have, the anchor grows to more of the string.

Segments, and where neighbouring segments differ their single starts, are sorted deep-shallow: multikey quicksort on eight
bytes at a time down to a shallow depth, then blind tries for the groups that still agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratingsrec.llm.common import written

#: Bytes of a repeated string, of an anchor's gram, and grams in a string (a power of two).
LENGTH, GRAM, GRAMS = 100, 37, 64
#: Bytes of the longest segment: all starts that one anchor can serve, and the string at the last of them.
SEGMENT = GRAMS - 1 + LENGTH
#: Eight-byte keys that quicksort looks at before blind tries take over.
SHALLOW = 3
#: Segments that are sorted at a time, and the most that may share an anchor before it grows.
AT_ONCE = 60_000

BASE = 0x9E3779B97F4A7C15
BYTES = np.random.default_rng(1).integers(0, 2**64, 256, np.uint64)


def power(n: int) -> np.uint64:
    return np.uint64(pow(BASE, n, 2**64))


def segments(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(gram, first, last, anchor) of a text's segments: the anchor's hash, the starts it serves and its position."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 4
    part, size, rolled, done = BYTES[np.frombuffer(data, np.uint8)], 1, None, 0
    while size <= GRAM:  # hashes of 1, 2, 4 ... bytes, put together to one of GRAM bytes
        if GRAM & size:
            rolled = part if rolled is None else rolled[: len(part) - done] * power(size) + part[done:]
            done += size
        part = part[:-size] * power(size) + part[size:]
        size *= 2
    rolled = rolled[: len(data) - GRAM + 1]
    rolled = (rolled ^ (rolled >> np.uint64(29))) * np.uint64(BASE)
    least = (rolled & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(rolled), dtype=np.uint64)
    step = 1
    while step < GRAMS:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    return rolled[anchor[first]].view(np.int64), first, np.append(first[1:], len(anchor)) - 1, anchor[first]


def groups_of(order: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the runs of equal keys along ``order``; also says which rows share their run."""
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    number = np.cumsum(new) - 1
    return number, np.bincount(number, minlength=1)[number] > 1


def deep_shallow(keys: np.ndarray) -> np.ndarray:
    """Group numbers of the rows of ``keys`` (strings as eight-byte words): equal for equal strings only."""
    group, rows, used = np.zeros(len(keys), np.int64), np.arange(len(keys)), 1
    for depth in range(min(SHALLOW, keys.shape[1])):  # multikey quicksort: one key at a time, within groups
        own, key = group[rows], keys[rows, depth]
        order = np.lexsort((key, own))
        number, shared = groups_of(order, own, key)
        rows = rows[order]
        group[rows] = number + used
        used += len(keys)
        rows = rows[shared]
    while len(rows):
        # One level of all blind tries: a string branches off its group's first where they first differ, and only the
        # key there decides the branch.  Strings that differ nowhere are equal and leave together.
        own = group[rows]
        start = np.flatnonzero(np.diff(own, prepend=-1))
        lead = np.repeat(rows[start], np.diff(np.append(start, len(rows))))
        differ = keys[rows] != keys[lead]
        at = differ.argmax(axis=1)
        apart = differ[np.arange(len(rows)), at]
        rows, own, at = rows[apart], own[apart], at[apart]
        key = keys[rows, at]
        order = np.lexsort((key, at, own))
        number, shared = groups_of(order, own, at, key)
        rows = rows[order]
        group[rows] = number + used
        used += len(keys)
        rows = rows[shared]
    return group


def words(text: np.ndarray, *heads: np.ndarray) -> np.ndarray:
    """Rows of bytes as eight-byte words, behind further integer columns."""
    padded = np.zeros((len(text), -(-text.shape[1] // 8) * 8), np.uint8)
    padded[:, : text.shape[1]] = text
    return np.column_stack([*(h.astype(np.int64).view(np.uint64) for h in heads), padded.view(">u8").astype(np.uint64)])


def later(group: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether a row's group holds one that starts earlier: in a smaller document, or before it in the same."""
    order = np.lexsort((start, doc, group))
    found = np.zeros(len(group), bool)
    same = group[order][1:] == group[order][:-1]
    found[order[1:]] = same
    # Rows at the very same place are copies of one row, not earlier ones.
    lead = np.flatnonzero(np.append(True, ~same)) if len(order) else order
    lead = np.repeat(order[lead], np.diff(np.append(lead, len(order))))
    found[order] &= (doc[order] != doc[lead]) | (start[order] != start[lead])
    return found


Rows = dict[str, np.ndarray]  # gram, doc_id, first, last, at (of the anchor in the segment), text (rows of SEGMENT bytes)


def sort_segments(rows: Rows) -> np.ndarray:
    """Which segments equal an earlier one."""
    keys = words(rows["text"], rows["gram"], rows["at"] * 1000 + rows["last"] - rows["first"])
    return later(deep_shallow(keys), rows["doc_id"], rows["first"])


def sort_starts(rows: Rows) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(doc_id, from, to): runs of repeated starts in segments of which no two are equal."""
    order = np.argsort(rows["gram"], kind="stable")
    _, shared = groups_of(order, rows["gram"])
    rows = {k: v[order[shared]] for k, v in rows.items()}
    covered = np.zeros((len(rows["gram"]), GRAMS + 1), bool)
    for before in range(GRAMS):  # equal strings lie equally far before their anchors
        start = rows["at"] - before
        own = np.flatnonzero((start >= 0) & (start <= rows["last"] - rows["first"]))
        text = np.take_along_axis(rows["text"][own], start[own, None] + np.arange(LENGTH), axis=1)
        group = deep_shallow(words(text, rows["gram"][own]))
        covered[own, start[own]] = later(group, rows["doc_id"][own], rows["first"][own] + start[own])
    edge = np.diff(covered.astype(np.int8), axis=1, prepend=0)
    (row, start), (_, stop) = np.nonzero(edge == 1), np.nonzero(edge == -1)
    yield rows["doc_id"][row], rows["first"][row] + start, rows["first"][row] + stop - 1


SPANS = ["doc_id", "from", "to"]
COLUMNS = ["gram", "doc_id", "first", "last", "at", "text"]
SEGMENTS = "gram long, doc_id long, first long, last long, at long, text binary"


def read_segments(table: pa.Table | pa.RecordBatch) -> Rows:
    rows = {c: table.column(c).to_numpy() for c in COLUMNS[:-1]}
    rows["text"] = np.frombuffer(b"".join(table.column("text").to_pylist()), np.uint8).reshape(-1, SEGMENT)
    return rows


def merged(rows: Rows) -> Iterator[pa.RecordBatch]:
    """Of equal segments, only the earliest goes on.

    The others are known to be repeated.  They leave as runs of starts, without a text and under a made-up anchor.
    """
    again = sort_segments(rows)
    text = pa.array([row.tobytes() for row in rows["text"][~again]], pa.binary())
    yield pa.RecordBatch.from_arrays([*(pa.array(rows[c][~again]) for c in COLUMNS[:-1]), text], COLUMNS)
    doc, first, last = (rows[c][again] for c in ("doc_id", "first", "last"))
    head = np.ones(len(doc), bool)  # of runs: where the segment before it is not its neighbour
    head[1:] = (doc[1:] != doc[:-1]) | (first[1:] != last[:-1] + 1)
    tail = np.append(head[1:], True)[: len(doc)]
    doc, first, last = doc[head], first[head], last[tail]
    runs = [doc * 1_000_003 + first, doc, first, last, np.zeros_like(doc)]
    yield pa.RecordBatch.from_arrays([*map(pa.array, runs), pa.nulls(len(doc), pa.binary())], COLUMNS)


def halves(rows: Rows, span: int) -> Rows:
    """Cut segments so that each serves starts of one block: ``span`` neighbouring distances before the anchor.

    All strings of a block have 101 - ``span`` bytes in common, which become the anchor.  Equal strings lie equally far
    before their old anchors, so they get equal new ones.
    """
    parts = []
    at, end = rows["at"], rows["last"] - rows["first"]
    for block in range(GRAMS // span):
        low, high = np.maximum(at - (block + 1) * span + 1, 0), np.minimum(at - block * span, end)
        own = np.flatnonzero(low <= high)
        low, high, before = low[own], high[own], at[own] - block * span
        padded = np.pad(rows["text"][own], ((0, 0), (0, SEGMENT)))
        core = np.take_along_axis(padded, before[:, None] + np.arange(LENGTH + 1 - span), axis=1)
        gram = np.full(len(own), block, np.uint64)
        for column in core.T:
            gram = gram * np.uint64(BASE) + BYTES[column]
        gram = (gram ^ (gram >> np.uint64(29))) * np.uint64(BASE)
        text = np.take_along_axis(padded, low[:, None] + np.arange(SEGMENT), axis=1)
        text[np.arange(SEGMENT) >= (high - low + LENGTH)[:, None]] = 0
        first = rows["first"][own]
        parts.append((gram.view(np.int64), rows["doc_id"][own], first + low, first + high, at[own] - low, text))
    return dict(zip(COLUMNS, map(np.concatenate, zip(*parts))))


def with_longer_anchors(parts: DataFrame) -> DataFrame:
    """Segments of which no more than AT_ONCE share an anchor, unless their whole strings are equal.

    The anchors that more segments share grow step by step to the whole string.  A step at most doubles the segments it
    cuts, and those that turn out equal are merged in each batch, so of a whole string about one for each batch is left.
    """
    done, span = [], GRAMS
    while span > 1:
        span //= 2
        parts = written(parts, "segments")
        # One row for every AT_ONCE segments at most.
        often = parts.where("text is not null").groupBy("gram").count().where(F.col("count") > AT_ONCE)
        often = written(often.select("gram", F.lit(True).alias("often")), "frequent")
        if often.isEmpty():
            break
        marked = parts.join(F.broadcast(often), "gram", "left")
        done.append(marked.where("often is null or text is null").select(COLUMNS))

        def cut(batches: Iterator[pa.RecordBatch], span: int = span) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from merged(halves(read_segments(batch), span))

        parts = marked.where("often and text is not null").select(COLUMNS).mapInArrow(cut, SEGMENTS)
    for part in done:
        parts = parts.union(part)
    return parts


def shared_segments(docs: DataFrame) -> DataFrame:
    """The segments whose anchors occur more than once, and runs of starts that are known to be repeated."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.encode(F.coalesce("text", F.lit("")), "utf-8").alias("data"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.slice(k, 500)
                grams = [segments(data.as_py())[0] for data in part.column(1)]
                at = np.repeat(np.arange(len(part)), [len(g) for g in grams])
                yield pa.RecordBatch.from_arrays([np.concatenate(grams), part.column(0).take(pa.array(at))], ["gram", "doc_id"])

    repeated = written(
        docs.mapInArrow(anchors, "gram long, doc_id long")
        .withColumn("n", F.count("*").over(Window.partitionBy("gram")))
        .where("n > 1")
        .groupBy("doc_id")
        .agg(F.collect_set("gram").alias("grams"), F.max("n").alias("most")),  # no more than the document has
        "anchors",
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Segments with repeated anchors."""
        for batch in batches:
            held: list[tuple[np.ndarray, ...]] = []
            count = 0
            for k in range(len(batch)):
                data = batch.column("data")[k].as_py()
                gram, first, last, anchor = segments(data)
                some = np.isin(gram, batch.column("grams")[k].values.to_numpy())
                gram, first, last, anchor = gram[some], first[some], last[some], anchor[some]
                padded = np.frombuffer(data + bytes(SEGMENT), np.uint8)
                text = padded[first[:, None] + np.arange(SEGMENT)]
                text[np.arange(SEGMENT) >= (last - first + LENGTH)[:, None]] = 0
                held.append((gram, np.full(len(gram), batch.column("doc_id")[k].as_py()), first, last, anchor - first, text))
                count += len(gram)
                if count >= AT_ONCE or k == len(batch) - 1:
                    yield from merged(dict(zip(COLUMNS, map(np.concatenate, zip(*held)))))
                    held, count = [], 0

    parts = docs.join(repeated.drop("most"), "doc_id").mapInArrow(cut, SEGMENTS)
    most = repeated.agg(F.max("most")).first()[0] or 0
    return with_longer_anchors(parts) if most > AT_ONCE else parts


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): each document's runs [from, to] of starts whose strings occur earlier; only if there are any."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Repeated starts among segments that arrive sorted by anchor."""

        def found(table: pa.Table) -> Iterator[pa.RecordBatch]:
            known = pc.is_null(table.column("text"))
            yield from table.filter(known).select(["doc_id", "first", "last"]).rename_columns(SPANS).to_batches()
            rows = read_segments(table.filter(pc.invert(known)))
            again = sort_segments(rows)
            yield pa.RecordBatch.from_arrays([pa.array(rows[c][again]) for c in ("doc_id", "first", "last")], SPANS)
            for columns in sort_starts({c: v[~again] for c, v in rows.items()}):
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], SPANS)

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= AT_ONCE:
                table = pa.Table.from_batches(held)
                grams = table.column("gram").to_numpy()
                whole = int(np.searchsorted(grams, grams[-1]))  # the last anchor may go on in the next batch
                if whole:
                    yield from found(table.slice(0, whole))
                    held = table.slice(whole).to_batches()
        if held:
            yield from found(pa.Table.from_batches(held))

    spans = shared_segments(docs).repartition("gram").sortWithinPartitions("gram").mapInArrow(compare, "doc_id long, from long, to long")
    return written(spans.groupBy("doc_id").agg(F.collect_list(F.struct("from", "to")).alias("spans")), "spans")


def remove_repeats(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept, rest) of every document of ``docs`` (doc_id, text).

    ``kept`` is binary; ``rest`` is a struct of the columns named in ``keep``, null if there are none.

    Removes every byte of a 100-byte string that also starts earlier: in a document with a smaller doc_id, or before it
    in the same one.  Strings are judged on the input, not on what is left.  A null text counts as empty.  doc_id is a
    whole number; rows that repeat one lose the same bytes and do not count as each other's repeats.
    """
    spans = repeated_spans(docs)
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.encode(F.coalesce("text", F.lit("")), "utf-8").alias("data"),
        (F.struct(*keep) if keep else F.lit(None).cast("int")).alias("rest"),
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.slice(k, 500)
                rows = []
                for data, found in zip(part.column("data"), part.column("spans")):
                    data = data.as_py()
                    if not found.is_valid:
                        rows.append((len(data), 0, 0, data))
                        continue
                    start, stop = (found.values.field(i).to_numpy() for i in (0, 1))
                    depth = np.zeros(len(data) + 1, np.int64)
                    np.add.at(depth, start, 1)
                    np.add.at(depth, np.minimum(stop + LENGTH, len(data)), -1)
                    gone = np.cumsum(depth)[:-1] > 0
                    runs = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
                    rows.append((len(data), int(gone.sum()), runs, np.frombuffer(data, np.uint8)[~gone].tobytes()))
                columns = map(pa.array, zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *columns, part.column("rest")], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "rest"]
                )

    schema = StructType().add("doc_id", "long").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    return texts.join(spans, "doc_id", "left").mapInArrow(remove, schema.add("kept", "binary").add(texts.schema["rest"]))


def cleaned(docs: DataFrame) -> DataFrame:
    """``docs`` with its own columns and the repeats removed from ``text``.

    Characters of which a cut leaves only some bytes go as well.  A text without repeats stays as it is, null included.
    """
    rest = tuple(c for c in docs.columns if c != "doc_id")
    found = remove_repeats(docs, rest)
    text = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "")
    text = F.when(F.col("n_removed") > 0, text).otherwise(F.col("rest")["text"])
    return found.select(
        *(
            F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias(c) if c == "doc_id"
            else text.alias(c) if c == "text"
            else F.col("rest")[c].alias(c)
            for c in docs.columns
        )
    )
