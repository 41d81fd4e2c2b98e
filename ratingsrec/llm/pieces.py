"""Encode texts as sentence pieces and decode them again, with the ids that byte-pair merging gives.

Merging joins the best-scored neighbours of the whole text again and again.  The same pieces follow from left to right:
a row of pieces is the result of merging if every two neighbours, merged by themselves, stay the two pieces they are.
So the encoder takes the longest piece that fits the one before it, shorter ones where it does not, and steps back where
none does.  Positions without a way on are marked and never entered again, which keeps the time linear.  An
Aho-Corasick automaton over the reversed pieces tells the longest piece at every position.

No piece holds a blank after another character, or a Latin letter beside anything but letters and a leading blank.  So
texts are encoded in chunks that end at such places, and each distinct chunk of a task once.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Stands for a blank inside pieces.
BLANK = "▁"
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
#: The score of neighbours that make no piece.
NEVER = float("-inf")
#: Chunks whose ids a task remembers.
REMEMBERED = 300_000
#: Rows that a task encodes or decodes at a time.
ROWS = 500


class Vocabulary(NamedTuple):
    """What a model file says: pieces by id (None for those that no text gives), their scores, and the ids of the 256 bytes."""

    pieces: list[str | None]
    scores: list[float]
    byte_ids: list[int]


def read_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Read a byte-pair model with byte fallback; by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names."""
    from sentencepiece import SentencePieceProcessor

    path = Path(model_file or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model = SentencePieceProcessor(model_proto=path.read_bytes())
    ids = range(model.get_piece_size())
    special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in ids]
    pieces = [None if hidden else model.id_to_piece(i) for i, hidden in zip(ids, special)]
    if any(p and re.search(f"[^{BLANK}]{BLANK}|[{LATIN}][^{LATIN}]|[^{LATIN}{BLANK}][{LATIN}]", p) for p in pieces):
        raise ValueError("a piece goes on where texts are cut into chunks")
    return Vocabulary(pieces, [model.get_score(i) for i in ids], [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])


class Encoder(dict):
    """Maps chunks to their ids, as native 32-bit integers in bytes; a chunk is encoded when first asked for."""

    CHUNK = re.compile(f"{BLANK}*[{LATIN}]+|{BLANK}*[^{BLANK}{LATIN}]+|{BLANK}+")

    def __init__(self, vocabulary: Vocabulary):
        from ahocorasick import Automaton

        self.ids = {piece: i for i, piece in enumerate(vocabulary.pieces) if piece}
        self.scores = {piece: vocabulary.scores[i] for piece, i in self.ids.items()}
        self.byte_ids = vocabulary.byte_ids
        self.automaton = Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece[::-1], len(piece))
        self.automaton.make_automaton()
        self.edges = lru_cache(None)(self.merged)  # at most one entry for each piece and character
        self.fits = lru_cache(1 << 20)(self.stay_apart)

    def merged(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]]:
        """Merge the characters of a piece, always the best-scored neighbours, the first of equals.

        Returns what stands at its left edge and at its right edge in the course of this, each with the score at which it
        is merged into the next; the last ones are never merged.
        """
        parts, left, right = list(piece), [], []
        scores = [self.scores.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > NEVER:
            k = scores.index(best)
            if k == 0:
                left.append((parts[0], best))
            if k == len(scores) - 1:
                right.append((parts[-1], best))
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            del scores[k]
            for n in range(max(k - 1, 0), min(k + 1, len(scores))):
                scores[n] = self.scores.get(parts[n] + parts[n + 1], NEVER)
        return [*left, (parts[0], NEVER)], [*right, (parts[-1], NEVER)]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both gives these two pieces.

        Only what stands at the seam can join across it, so both sides are merged again there, the better score first.
        A piece's parts have better scores than the piece, as merging learned them earlier.
        """
        ends, starts = iter(self.edges(left)[1] if left else [("", NEVER)]), iter(self.edges(right)[0])
        (a, a_score), (b, b_score) = next(ends), next(starts)
        while True:
            across = self.scores.get(a + b, NEVER) if a else NEVER
            if across > a_score and across >= b_score:
                return False
            if a_score == b_score == NEVER:
                return a == left and b == right
            if a_score >= b_score:
                a, a_score = next(ends)
            else:
                b, b_score = next(starts)

    def split(self, chunk: str) -> list[str]:
        """The pieces of a chunk; a character that is no piece stands alone."""
        n, ids, fits = len(chunk), self.ids, self.fits
        longest = array("I", [1]) * n
        for end, size in reversed(list(self.automaton.iter(chunk[::-1]))):  # the longest at an end comes first there
            longest[~end] = size
        failed = None
        found, last, at = [], "", 0
        size = longest[0]
        while True:
            piece = chunk[at : at + size]
            if fits(last, piece) and not (failed and failed[at + size >> 3] >> (at + size & 7) & 1):
                found.append(piece)
                last = piece
                at += size
                if at == n:
                    return found
                size = longest[at]
                continue
            size -= 1
            while not size:  # no way on from here
                failed = failed or bytearray(n // 8 + 1)  # a bit for each position
                failed[at >> 3] |= 1 << (at & 7)
                size = len(found.pop())
                at -= size
                size -= 1
                last = found[-1] if found else ""
            while size > 1 and chunk[at : at + size] not in ids:
                size -= 1

    def __missing__(self, chunk: str) -> bytes:
        ids = []
        for piece in self.split(chunk):
            ids += [self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in piece.encode()]
        if len(self) >= REMEMBERED:
            self.clear()
        self[chunk] = held = array("i", ids).tobytes()
        return held

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        chunks = self.CHUNK.findall(BLANK + text.replace(" ", BLANK))
        return np.frombuffer(b"".join(map(self.__getitem__, chunks)), np.int32)


def one_by_one(error: UnicodeError) -> tuple[str, int]:
    """Replace every byte of a broken character."""
    return "�" * (error.end - error.start), error.end


class Decoder:
    """Turns ids back into text.  Ids of no piece or byte give nothing."""

    def __init__(self, vocabulary: Vocabulary):
        codecs.register_error("one-by-one", one_by_one)
        self.leads = {i for i, piece in enumerate(vocabulary.pieces) if piece and piece[0] == BLANK}
        self.parts = [(piece or "").replace(BLANK, " ").encode() for piece in vocabulary.pieces]
        for b, i in enumerate(vocabulary.byte_ids):
            self.parts[i] = bytes([b])

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the blank that encoding puts before every text."""
        ids = ids.tolist()
        text = b"".join(map(self.parts.__getitem__, ids)).decode(errors="one-by-one")
        return text[1:] if ids and ids[0] in self.leads else text


def encode(docs: DataFrame, vocabulary: Vocabulary | None = None) -> DataFrame:
    """(doc_id, ids) for every row of ``docs`` (doc_id, text): the ids of the whole text.

    A null or empty text has no ids.  Other columns are left out, and rows that repeat a doc_id are encoded each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary or read_vocabulary())
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            for k in range(0, len(batch), ROWS):
                part = batch.slice(k, ROWS)
                ids = [encoder.encode(text) for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {kind}, ids array<int>")


def decode(tokens: DataFrame, vocabulary: Vocabulary | None = None) -> DataFrame:
    """(doc_id, ids, text) for every row of ``tokens`` (doc_id, ids).  Null ids give an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary or read_vocabulary())
    kind = tokens.schema["doc_id"].dataType.simpleString()

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(shared.value)
        for batch in batches:
            for k in range(0, len(batch), ROWS):
                part = batch.slice(k, ROWS)
                lists = part.column(1)
                texts = [decoder.decode(ids.values.to_numpy()) if ids.is_valid else "" for ids in lists]
                yield pa.RecordBatch.from_arrays([part.column(0), lists, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(decoded, f"doc_id {kind}, ids array<int>, text string")
