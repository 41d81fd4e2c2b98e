"""Count a text's tokens under a unigram language model without tokenizing every word again.

The distinct words of a batch of documents form a trie.  The best segmentation of a prefix does not depend on what follows, so
its forward score is computed once for all words that share it; a word's token count is stored where it ends, and a
document's count is the sum over its words.  Walking the words in sorted order visits the trie depth-first, so only the
current path is kept.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratingsrec.llm.common import distinct_words

#: Stands for the blank before a word.
MARK = "▁"
#: What an unknown character scores below the rarest piece.
PENALTY = 10.0


def zipf_scores(model_file: str) -> dict[str, float]:
    """Log-probabilities of the pieces of a SentencePiece file, which lists them by falling frequency.

    The r-th piece gets a probability in proportion to 1 / r (Zipf's law).  Control and byte pieces are left out.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = [
        model.id_to_piece(i)
        for i in range(model.vocab_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    total = math.log(sum(1 / r for r in range(1, len(pieces) + 1)))
    return {piece: -math.log(r) - total for r, piece in enumerate(pieces, 1)}


def count_words(words: list[str], scores: dict[str, float]) -> Iterator[tuple[str, int]]:
    """(word, number of pieces in its best segmentation) for distinct words; ties go to the longer last piece.

    A character that no piece covers counts as its UTF-8 bytes.
    """
    longest = max(map(len, scores), default=1)
    unknown = min(scores.values(), default=0.0) - PENALTY
    last, best, tokens = "", [0.0], [0]
    for word in sorted(words):
        shared = 0
        for a, b in zip(last, word):
            if a != b:
                break
            shared += 1
        del best[shared + 1 :], tokens[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            top, n = -math.inf, 0
            for start in range(max(0, end - longest), end):
                score = scores.get(word[start:end])
                if score is not None and best[start] + score > top:
                    top, n = best[start] + score, tokens[start] + 1
            if word[end - 1] not in scores and best[end - 1] + unknown > top:
                top, n = best[end - 1] + unknown, tokens[end - 1] + len(word[end - 1].encode())
            best.append(top)
            tokens.append(n)
        last = word
        yield word, tokens[-1]


def count_tokens(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """(doc_id, n_words, n_tokens) of every document's whole text; 0 for null and empty texts.

    A word is a run of other characters than blanks, and is segmented with the mark for the blank before it.
    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.  It is read once, and its
    scores go to every task.
    """
    scores = zipf_scores(model_file or str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    shared = docs.sparkSession.sparkContext.broadcast(scores)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, ids, ends = distinct_words(batch.column(1))
            tokens = dict(count_words([MARK + w for w in words], shared.value))
            each = np.array([tokens[MARK + w] for w in words], np.int64)
            sums = np.concatenate([[0], np.cumsum(each[ids])])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(ends)), pa.array(np.diff(sums[ends]))], ["doc_id", "n_words", "n_tokens"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_words long, n_tokens long")
