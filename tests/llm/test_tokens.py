"""Token counts and packing against the tokenizers library."""

import os
import random
import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from ratingsrec.llm import packing, token_counts

TEXTS = [
    None, "", " \t\r\n\x0b\x0c ", "One two.  THREE,four", "naïve Éa e\u0301x ΟΔΟΣ ß½x 3½ a_b don't it's'", "word### <|endoftext|> W!",
    "a\u00a0b\u2028c \x1c d\x85", "漢字 かな 🎉🎉, ok...", "x" * 30_000, "the thing then them they " * 3000, " lead", "trail ",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text) for i, text in enumerate([*TEXTS, *TEXTS])]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("length", F.lit("clash")).repartition(3)


def test_pieces_hold_the_tokenizers_ids(docs):
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    got = {}
    for r in packing.token_pieces(docs).orderBy("doc_id", "piece").collect():
        assert r.length * 4 == len(r.ids) and r.start * 4 == len(got.get(r.doc_id, b""))
        assert r.length <= 2048
        got[r.doc_id] = got.get(r.doc_id, b"") + bytes(r.ids)
    for i, text in enumerate([*TEXTS, *TEXTS]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert got[i] == b"".join(x.to_bytes(4, "little") for x in ids), text


def test_packing_is_gapless_and_complete(docs):
    pieces = packing.token_pieces(docs)
    packed = packing.pack(pieces.withColumn("crc", F.crc32("ids"))).collect()
    want = Counter((r.doc_id, r.piece, r.length, zlib.crc32(r.ids)) for r in pieces.collect())
    assert Counter((r.doc_id, r.piece, r.length, r.crc) for r in packed) == want
    held = {}
    for r in packed:
        held.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in held.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    made = packing.sequences(packing.pack(pieces)).collect()
    assert sum(len(r.ids) for r in made) == sum(len(r.ids) for r in pieces.collect())


@pytest.mark.parametrize("kind", ["halves", "mixed", "small", "equal"])
def test_plan_is_near_the_lower_bound(kind):
    rng = random.Random(kind)
    draw = {
        "halves": lambda: rng.randint(80, 120), "mixed": lambda: min(200, int(rng.expovariate(1 / 60)) + 1),
        "small": lambda: rng.randint(1, 9), "equal": lambda: 67,
    }[kind]
    demand = Counter(draw() for _ in range(3000))
    plan = packing.plan_sequences(demand, 200)
    used = Counter()
    for pattern, times in plan.items():
        assert sum(length * copies for length, copies in pattern) <= 200
        for length, copies in pattern:
            used[length] += copies * times
    assert used == demand
    count = sum(plan.values())
    assert count <= sum(packing.best_fit(demand, 200).values())
    if kind in ("mixed", "small"):
        assert count <= 1.01 * sum(n * k for n, k in demand.items()) / 200 + 1


def test_empty_tables(docs):
    assert packing.pack(packing.token_pieces(docs.where("false"))).count() == 0
    assert token_counts.count_tokens(docs.where("false")).count() == 0


def test_counts_match_a_unigram_model():
    rng = random.Random(3)
    pieces = {"".join(rng.choices("abc", k=rng.randint(1, 4))): -rng.random() * 9 for _ in range(60)} | {"▁": -2.5}
    pieces.pop("c", None)  # to have an unknown character
    words = {"▁" + "".join(rng.choices("abcé", k=rng.randint(0, 12))) for _ in range(800)}
    unigram = models.Unigram([("<unk>", 0.0), *pieces.items()], unk_id=0)
    for word, n in token_counts.count_words(sorted(words), pieces):
        if not {"c", "é"} & set(word):
            assert n == len(unigram.tokenize(word)), word
    assert dict(token_counts.count_words(["▁é", "▁éa"], {"▁": -1.0, "a": -1.0})) == {"▁é": 3, "▁éa": 4}


def test_document_counts_add_up(docs):
    scores = token_counts.zipf_scores(str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    for r in token_counts.count_tokens(docs).collect():
        words = (TEXTS * 2)[r.doc_id] or ""
        words = [w for w in words.replace("\t", " ").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
        counts = dict(token_counts.count_words(list({"▁" + w for w in words}), scores))
        assert (r.n_words, r.n_tokens) == (len(words), sum(counts["▁" + w] for w in words))
