"""The corpus pipeline on a small corpus made for the test."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from ratingsrec.llm import packing


def test_stages_keep_columns_and_clean_documents(spark):
    rng = random.Random(6)
    fresh = lambda n: " ".join("".join(rng.choices("abcdéf", k=rng.randint(2, 9))) for _ in range(n))
    shared, base = fresh(40), fresh(80)
    texts = [fresh(60) for _ in range(60)] + [base] * 5 + [base + " end"] + [f"{fresh(50)} {shared} {fresh(50)}" for _ in range(4)]
    texts += [None, "", "12 34", "long " * 9000]
    rows = [(i, t, "en" if i % 2 else "fr", ["a", None, "b"][i % 3], len(t or ""), "clash") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string")
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        after = stage(spark, df, "").checkpoint()
        assert after.columns == df.columns and after.schema["doc_id"].dataType == df.schema["doc_id"].dataType
        ids = {r.doc_id for r in after.collect()}
        if k == 0:
            assert ids == set(range(71)) - {70} | {73}
        if k == 1:
            assert ids == set(range(61)) | set(range(66, 70)) | {73}
        if k == 2:
            kept = {r.doc_id: r for r in after.collect()}
            assert all(kept[i].text == texts[i] for i in range(61))
            assert shared in kept[66].text and not any(shared in kept[i].text for i in (67, 68, 69))
            assert all(r.n_chars == len(r.text) for r in kept.values())
        df = after
    sent = df.collect()
    assert len({r.doc_id for r in sent}) < len(sent)  # some are sent twice
    filled = corpus_pipeline.STAGES[-1][1](spark, df, "").collect()
    assert {p.doc_id for r in filled for p in r.pieces} == {r.doc_id for r in sent}
    copies = {}
    for r in filled:
        assert len(r.ids) == 4 * sum(p.length for p in r.pieces) <= 4 * 2048
        for p in r.pieces:
            copies.setdefault((p.doc_id, p.copy), {})[p.start] = bytes(r.ids[4 * p.offset : 4 * (p.offset + p.length)])
    found = sorted((doc, b"".join(parts[k] for k in sorted(parts))) for (doc, _), parts in copies.items())
    whole = {}
    for r in packing.token_pieces(df.withColumn("doc_id", F.struct("doc_id", "text"))).collect():
        whole.setdefault(r.doc_id, {})[r.piece] = bytes(r.ids)
    tokens = {(key.doc_id, key.text): b"".join(parts[k] for k in sorted(parts)) for key, parts in whole.items()}
    assert found == sorted((r.doc_id, tokens[r.doc_id, r.text]) for r in sent)


def test_no_documents(spark):
    df = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        after = stage(spark, df, "")
        assert after.count() == 0
        df = after if after.columns == df.columns else df
