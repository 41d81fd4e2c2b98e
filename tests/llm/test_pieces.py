"""Sentence pieces against the sentencepiece library."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from ratingsrec.llm import pieces

TEXTS = [
    None, "", " ", "   ", "a  b ", "\n\n a\tb\r\n", "\x00 ▁a ▁▁", "<0x0A><unk></s>", "naïve Éa éx １２３ ﬁ", "漢字 かな 🎉🎉, ok...",
    "x" * 30_000, " " * 5_000 + "=" * 5_000, "abcabcab" * 500, "the thing then them they " * 3000,
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


def test_same_ids_and_texts_as_the_library(spark, library):
    rows = [(k, text, "clash") for k, text in enumerate(TEXTS * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    got = {r.doc_id: r for r in pieces.decode(pieces.encode(docs)).collect()}
    assert len(got) == len(rows)
    for k, text, _ in rows:
        ids = library.encode(text or "")
        assert (got[k].ids, got[k].text) == (ids, library.decode(ids)), text
    assert pieces.decode(pieces.encode(docs.where("false"))).count() == 0


def test_random_texts(library):
    rng = random.Random(5)
    encoder = pieces.Encoder(pieces.read_vocabulary())
    words = [p for p in encoder.ids if len(p) > 2]
    draws = [
        lambda: rng.choice(words).replace(pieces.BLANK, " "), lambda: rng.choice("aeinorst"), lambda: rng.choice(" \n=-_/.0123456789"),
        lambda: chr(rng.choice([rng.randint(32, 0x24F), rng.randint(0x370, 0x5FF), rng.randint(0x3040, 0x9FFF), 0x1F600])),
    ]
    for _ in range(4000):
        some = rng.sample(draws, rng.randint(1, 4))
        text = "".join(rng.choice(some)() for _ in range(rng.randint(1, 40)))
        assert encoder.encode(text).tolist() == library.encode(text), text


def test_random_ids_decode(library):
    rng = random.Random(6)
    vocabulary = pieces.read_vocabulary()
    decoder = pieces.Decoder(vocabulary)
    for _ in range(2000):
        ids = [rng.choice(vocabulary.byte_ids) if rng.random() < 0.6 else rng.randint(259, 31999) for _ in range(rng.randint(0, 9))]
        assert decoder.decode(np.array(ids, np.int32)) == library.decode(ids), ids
