"""Cut tokenized documents into pieces and pack the pieces into as few fixed-size sequences as possible.

Only lengths matter to the packing, so it is planned on the histogram of piece lengths, which has at most one entry per
possible length.  The plan is a configuration linear program: use as few patterns (multisets of lengths that fit into a
sequence) as possible so that every length is covered as often as it occurs.  Multiplicative weights solve it: lengths
get prices, knapsack dynamic programming tells which patterns are worth most, and prices rise for lengths that leave
sequences part-filled.  The fractional solution is rounded down, and best fit packs the rest.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Callable, Iterator
from pathlib import Path
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsrec.llm.common import distinct_words, gathered, running_totals, written

CAPACITY = 2048
#: Ends every document.
SEPARATOR = 0
#: Price updates of the linear program.
ROUNDS = 8
#: How strongly a price answers to the last round.
RATE = 0.5
#: Tokens that are packed together where the order of the documents matters: some 1,000 sequences.
RANGE = 2_000_000
Pattern = tuple[tuple[int, int], ...]  # (length, copies), longest first


class WordTokenizer:
    """Token ids of many distinct words, by a tokenizer that drops blanks and never joins what they separate.

    A run of letters and the punctuation after it are tokenized apart, as the tokenizer does itself, so the letters are
    tokenized once whatever follows them.  Lower-case letters in composed form need no normalizing.
    """

    PARTS = re.compile(r"([^\W\d_]+)([^\w\s]*)")

    def __init__(self, source: str):
        """source: the content of the tokenizer's JSON file."""
        from tokenizers import Tokenizer

        self.full = Tokenizer.from_str(source)
        steps = [{"type": "WhitespaceSplit"}, {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]
        plain = json.loads(source) | {"normalizer": None, "added_tokens": []}
        self.letters = Tokenizer.from_str(json.dumps(plain | {"pre_tokenizer": {"type": "Sequence", "pretokenizers": steps}}))
        ends = plain["model"]["end_of_word_suffix"]
        self.ends = np.zeros(max(plain["model"]["vocab"].values()) + 1, bool)
        self.ends[[i for token, i in plain["model"]["vocab"].items() if token.endswith(ends)]] = True

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, ends): word k has the ids from ends[k] up to ends[k + 1]."""
        parts: dict[str, int] = {}
        first, second = np.empty(len(words), np.int64), np.full(len(words), -1)
        for k, word in enumerate(words):
            found = self.PARTS.fullmatch(word)
            if found and found[2] and found[1].isalpha():
                second[k] = parts.setdefault(found[2], len(parts))
                word = found[1]
            first[k] = parts.setdefault(word, len(parts))
        plain = [w for w in parts if w.isalpha() and w == w.lower() and is_normalized("NFC", w)]
        rest = list(parts.keys() - set(plain))
        # A few at a time: an encoding holds much more than its ids.
        lines = (" ".join(plain[k : k + 1000]) for k in range(0, len(plain), 1000))
        found = [np.array(self.letters.encode_batch_fast([x], add_special_tokens=False)[0].ids, np.uint32) for x in lines]
        ids = np.concatenate([np.zeros(0, np.uint32), *found])
        stops = np.flatnonzero(self.ends[ids]) + 1
        batches = (self.full.encode_batch_fast(rest[k : k + 1000], add_special_tokens=False) for k in range(0, len(rest), 1000))
        others = [np.array(e.ids, np.uint32) for batch in batches for e in batch]
        sizes = np.concatenate([np.diff(stops, prepend=0), [len(x) for x in others]]).astype(np.int64)
        ids = np.concatenate([ids, *others])
        place = np.array([parts[w] for w in [*plain, *rest]], np.int64)
        at, size = np.zeros((2, len(parts) + 1), np.int64)  # the last stands for no second part
        at[place], size[place] = np.cumsum(sizes) - sizes, sizes
        both = np.stack([first, second], axis=1)
        return ids[gathered(at[both].ravel(), size[both].ravel())], np.concatenate([[0], np.cumsum(size[both].sum(axis=1))])


Batches = Iterator[pa.RecordBatch]


def piece_cutter(spark: SparkSession, tokenizer_file: str | None, capacity: int) -> Callable[[Batches], Batches]:
    """What turns a task's batches of (doc_id, text) into those of ``token_pieces``."""
    source = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text()
    shared = spark.sparkContext.broadcast(source)

    def cut(batches: Batches) -> Batches:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        tokenizer = WordTokenizer(shared.value)
        end = np.uint32(SEPARATOR).tobytes()
        for batch in batches:
            texts = batch.column(1)
            if not pc.any(pc.match_substring(texts, "<|")).as_py():  # special tokens keep their case
                texts = pc.ascii_lower(texts)
            words, word_ids, ends = distinct_words(texts)
            ids, at = tokenizer.encode(words)
            sizes = np.diff(at)
            for first in range(0, len(batch), 500):
                rows = []
                for k in range(first, min(first + 500, len(batch))):
                    own = word_ids[ends[k] : ends[k + 1]]
                    data = ids[gathered(at[own], sizes[own])].astype("<u4").tobytes() + end
                    for piece, start in enumerate(range(0, len(data), 4 * capacity)):
                        part = data[start : start + 4 * capacity]
                        rows.append((k, piece, start // 4, len(part) // 4, part))
                k, *columns = zip(*rows)
                kinds = pa.int32(), pa.int64(), pa.int64(), pa.binary()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(k)), *map(pa.array, columns, kinds)],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    return cut


def token_pieces(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, ids): every document's token ids and a separator, cut into pieces.

    Only documents longer than ``capacity`` are cut, and only their last piece is shorter.  ``ids`` holds little-endian
    unsigned 32-bit ids.  A null text counts as empty and gives the separator alone.  Rows that repeat a doc_id are cut each.
    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names; its content travels with the
    tasks.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        piece_cutter(docs.sparkSession, tokenizer_file, capacity), f"doc_id {kind}, piece int, start long, length long, ids binary"
    )


def best_values(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """The highest price of pieces that fit into every room up to ``capacity``: knapsack dynamic programming."""
    best = np.zeros(capacity + 1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(int(lengths[0]), capacity + 1):
        n = fitting[room]
        best[room] = max(best[room - 1], (best[room - lengths[:n]] + prices[:n]).max())
    return best


def cover(lengths: np.ndarray, wanted: np.ndarray, prices: np.ndarray, capacity: int) -> Counter[Pattern]:
    """How often to use which pattern, as fractions, so that every length is covered exactly.

    Each pattern starts with the longest piece left and is completed to the highest price that the knapsack table promises.
    Of lengths that lead there equally, the longest comes next.  A pattern is used until one of its
    lengths runs out, and the table is made anew whenever a quarter of the lengths has.
    """
    used: Counter[Pattern] = Counter()
    while len(lengths):
        left, best = wanted.astype(float), best_values(lengths, prices, capacity)
        while (some := np.count_nonzero(left)) * 4 > 3 * len(lengths) or some and len(lengths) <= 8:
            k = int(np.flatnonzero(left)[-1])
            held, room = Counter({k: 1}), capacity - int(lengths[k])
            while n := int(np.searchsorted(lengths, room, side="right")):
                value = np.where(left[:n] > 0, best[room - lengths[:n]] + prices[:n], -1.0)
                if (most := value.max()) < 0:
                    break
                k = int(np.flatnonzero(value >= most - 1e-6)[-1])
                held[k] += 1
                room -= int(lengths[k])
            times = min(left[k] / copies for k, copies in held.items())
            for k, copies in held.items():
                left[k] = max(0.0, left[k] - copies * times)
                left[k] *= left[k] > 1e-6
            used[tuple(sorted(((int(lengths[k]), copies) for k, copies in held.items()), reverse=True))] += times
        alive = left > 0
        lengths, wanted, prices = lengths[alive], left[alive], prices[alive]
    return used


def fractional_patterns(demand: dict[int, int], capacity: int, rounds: int = ROUNDS) -> Counter[Pattern]:
    """The best cover of all rounds.  After each, a length's price moves towards its share of the sequences it is in.

    So lengths that leave sequences part-filled get dearer, and the next round looks for better company for them first.
    """
    lengths = np.array(sorted(demand))
    wanted = np.array([demand[n] for n in lengths.tolist()])
    prices, least, found = lengths / capacity, wanted @ lengths / capacity, None
    for _ in range(rounds):
        used = cover(lengths, wanted, prices, capacity)
        if not found or used.total() < found.total():
            found = used
        if found.total() <= 1.001 * least + 1:
            break
        shares = Counter()
        for pattern, times in used.items():
            filled = sum(length * copies for length, copies in pattern)
            for length, copies in pattern:
                shares[length] += copies * times * length / filled
        shares = np.array([shares[n] for n in lengths.tolist()]) / wanted
        prices = prices * (shares / prices) ** RATE
    return found


def plan_sequences(demand: dict[int, int], capacity: int = CAPACITY, rounds: int = ROUNDS) -> Counter[Pattern]:
    """Patterns and how many sequences use each, so that every length is used exactly as often as ``demand`` says.

    Rounding down leaves less than one sequence of every pattern.  There are at most as many patterns as lengths, so best
    fit has a bounded number of pieces to place.
    """
    left, plan = dict(demand), Counter()
    if not demand:
        return plan
    for pattern, times in fractional_patterns(demand, capacity, rounds).items():
        if whole := int(times + 1e-6):
            plan[pattern] += whole
            for length, copies in pattern:
                left[length] -= whole * copies
    return plan + best_fit(left, capacity)


def best_fit(demand: dict[int, int], capacity: int) -> Counter[Pattern]:
    """Pack longest first, each piece into the fullest open sequence that still has room."""
    rooms: list[int] = []
    held: dict[int, list[Counter]] = {}
    for length in sorted(demand, reverse=True):
        for _ in range(demand[length]):
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms.pop(at)
                sequence = held[room].pop()
            else:
                room, sequence = capacity, Counter()
            sequence[length] += 1
            insort(rooms, room - length)
            held.setdefault(room - length, []).append(sequence)
    return Counter(tuple(sorted(s.items(), reverse=True)) for of in held.values() for s in of)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (doc_id, piece, length, any other columns) with their sequence_id and offset.

    Offsets in a sequence run without gaps from 0.  Pieces of equal length are interchangeable: they are numbered by
    doc_id and piece, and the plan says which numbers go to which sequences.  The pieces are written once, so keep
    long columns out and join them back by doc_id and piece where they are needed.
    """
    spark = pieces.sparkSession
    pieces = written(pieces, "pieces")
    histogram = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places, taken, sequence = [], Counter(), 0
    for pattern, times in sorted(plan_sequences(histogram, capacity).items(), reverse=True):
        offset = 0
        for length, copies in pattern:
            places.append((length, taken[length], taken[length] + copies * times, copies, sequence, offset))
            taken[length] += copies * times
            offset += copies * length
        sequence += times
    # At most a few entries for each pattern, of which there are a few for each length.
    plan = spark.createDataFrame(places, "length long, from long, to long, copies long, first long, base long")
    numbered = running_totals(pieces.withColumn("_one", F.lit(1)), "length", ["doc_id", "piece"], "_one", "_number")
    nth = F.col("_number") - F.col("from")
    return (
        numbered.join(F.broadcast(plan), "length")
        .where((F.col("_number") >= F.col("from")) & (F.col("_number") < F.col("to")))
        .withColumn("sequence_id", F.col("first") + F.floor(nth / F.col("copies")))
        .withColumn("offset", F.col("base") + nth % F.col("copies") * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids, pieces) from packed pieces that carry their ids: at most ``capacity`` tokens each.

    ``pieces`` lists what the sequence holds in order, with the other columns of ``packed``.
    """
    rest = [c for c in packed.columns if c not in ("sequence_id", "offset", "ids")]
    parts = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", *rest, "ids"))).alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    pieces = F.transform("parts", lambda part: part.dropFields("ids"))
    return parts.select("sequence_id", joined.alias("ids"), pieces.alias("pieces"))


def filled_sequences(
    docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY, tokens: int = RANGE
) -> DataFrame:
    """(sequence_id, ids, pieces): the pieces of ``token_pieces`` packed within each range of about ``tokens`` tokens.

    No piece leaves its range, so documents that are near each other stay so and nothing is shuffled; each range ends with
    a part-filled sequence or two.  A sequence stands where its first piece does, and lists its pieces' other columns.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    cut = piece_cutter(docs.sparkSession, tokenizer_file, capacity)

    def pack_range(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        queues: dict[int, list[int]] = {}
        for k, length in reversed(list(enumerate(table.column("length").to_pylist()))):
            queues.setdefault(length, []).append(k)
        plan = plan_sequences({length: len(queue) for length, queue in queues.items()}, capacity, rounds=2)
        made = [[queues[n].pop() for n, copies in pattern for _ in range(copies)] for pattern in plan for _ in range(plan[pattern])]
        made = sorted(map(sorted, made))
        for k in range(0, len(made), 500):
            some = made[k : k + 500]
            ends = np.cumsum([0, *map(len, some)])
            held = table.take(pa.array(np.concatenate(some))).combine_chunks()
            ids = held.column("ids").to_pylist()
            lengths = held.column("length").to_numpy()
            before = np.cumsum(lengths) - lengths
            offsets = pa.array(before - np.repeat(before[ends[:-1]], np.diff(ends)))
            columns = [held.column(c).combine_chunks() for c in ("doc_id", "piece", "start", "length")]
            struct = pa.StructArray.from_arrays([*columns, offsets], ["doc_id", "piece", "start", "length", "offset"])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([b"".join(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), struct),
                ],
                ["ids", "pieces"],
            )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in cut(batches):  # in the same worker, which holds the memory of one
            held.append(batch)
            size += pc.sum(batch.column("length")).as_py() or 0
            if size >= tokens:
                yield from pack_range(held)
                held, size = [], 0
        if size:
            yield from pack_range(held)

    part = f"struct<doc_id: {kind}, piece: int, start: long, length: long, offset: long>"
    packed = docs.select("doc_id", "text").mapInArrow(pack, f"ids binary, pieces array<{part}>")
    return packed.select(F.monotonically_increasing_id().alias("sequence_id"), "ids", "pieces")
