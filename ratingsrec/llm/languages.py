"""Language identification by rank-order profiles.

A profile lists the most frequent 1- to 3-letter grams of a text, most frequent first.  A document gets the language
whose profile is nearest to its own by out-of-place distance: the sum over the document's grams of how far their ranks
lie apart, with the profile's length for a gram that the language lacks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Grams in a profile.
PROFILE = 400
#: Labelled documents that a language's profile is learned from, at most.
SAMPLE = 2000
UNKNOWN = "und"

WORDS = re.compile(r"[^\W\d_]+")


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams of a text's words, as integers of 21 bits a letter, and how often each occurs."""
    padded = f" {' '.join(WORDS.findall(text.lower()))} "
    c = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.int64)
    inside = c[1:-1] != 32  # a gram may begin or end with the blank beside a word, but not span two words
    pairs = c[:-1] << 21 | c[1:]
    return np.unique(np.concatenate([c[c != 32], pairs, (pairs[:-1] << 21 | c[2:])[inside]]), return_counts=True)


def ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The most frequent grams, most frequent first; ties by gram."""
    return grams[np.lexsort((grams, -counts))[:size]]


def learn_profiles(docs: DataFrame, sample: int = SAMPLE, size: int = PROFILE) -> dict[str, np.ndarray]:
    """Profiles by language, from ``docs`` (doc_id, text, lang) whose text and lang are not null.

    Each language is learned from ``sample`` documents, those with the smallest hashes of doc_id, or all if fewer.
    """
    labelled = docs.where("text is not null and lang is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        labelled.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample).drop("n")
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list[str]] = {}
            for lang, text in zip(*map(pa.Array.to_pylist, batch.columns)):
                texts.setdefault(lang, []).append(text)
            for lang, of in texts.items():
                grams, counts = gram_counts(" ".join(of))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), grams, counts], ["lang", "gram", "n"])

    first = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = (
        labelled.select("doc_id", "text", "lang")
        .join(F.broadcast(chosen), ["doc_id", "lang"])  # at most ``sample`` ids a language
        .select("lang", "text")
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(first))
        .where(F.col("rank") <= size)
        .orderBy("lang", "rank")
        .collect()
    )
    profiles: dict[str, list[int]] = {}
    for r in rows:
        profiles.setdefault(r.lang, []).append(r.gram)
    return {lang: np.array(grams, np.int64) for lang, grams in profiles.items()}


def predict_languages(
    docs: DataFrame, profiles: dict[str, np.ndarray], size: int = PROFILE, keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """The columns ``keep`` of every document with lang_pred and score, from its whole text alone.

    ``score`` is 1 less the out-of-place distance as a share of the greatest possible one.  A null text or one without
    a letter gets ``und`` and 0, as does every text when there is no profile; ties go to the first language by name.
    """
    langs = sorted(profiles)
    known = np.unique(np.concatenate([profiles[x] for x in langs])) if langs else np.zeros(0, np.int64)
    ranks = np.full((len(langs), len(known) + 1), -1)
    for row, lang in zip(ranks, langs):
        row[np.searchsorted(known, profiles[lang])] = np.arange(len(profiles[lang]))

    def judge(text: str | None) -> tuple[str, float]:
        if not langs or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        own = ranked(*gram_counts(text), size)
        at = np.searchsorted(known, own)
        at[known[np.minimum(at, len(known) - 1)] != own] = len(known)
        there = ranks[:, at]
        apart = np.where(there < 0, size, np.abs(there - np.arange(len(own)))).sum(axis=1)
        best = int(apart.argmin())
        return langs[best], 1 - float(apart[best]) / (size * max(len(own), 1))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in keep),
                    pa.array([x for x, _ in found], pa.string()),
                    pa.array([s for _, s in found], pa.float64()),
                ],
                [*keep, "lang_pred", "score"],
            )

    schema = StructType([docs.schema[c] for c in keep]).add("lang_pred", "string").add("score", "double")
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(predict, schema)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that profiles are never learned from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2
