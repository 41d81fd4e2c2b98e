"""Language profiles on held-out documents, and URL rules and models."""

import random

import pytest
from pyspark.sql import functions as F

from ratingsrec.llm import languages, queries


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    got = queries.predict_languages(spark, f"{data_root}/sf0.01").join(docs, "doc_id").where("held_out and lang is not null")
    right, n = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.97


def test_odd_texts(spark):
    train = [(i, t, lang) for i in range(20) for t, lang in (("the cat and the dog", "en"), ("le chat et la souris", "fr"))]
    train += [(50, None, "xx"), (51, "no label", None), (52, "", "zz")]
    profiles = languages.learn_profiles(spark.createDataFrame(train, "doc_id long, text string, lang string").withColumn("n", F.lit(1)))
    assert profiles.keys() - {"zz"} == {"en", "fr"}
    texts = [None, "", "123 ½ !?", "THE DOG", "la souris " * 20_000, "x", "漢字"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("score", F.lit("clash"))
    got = {r.doc_id: r for r in languages.predict_languages(df, profiles).collect()}
    assert [got[i].lang_pred for i in range(5)] == ["und", "und", "und", "en", "fr"]
    assert all(0 <= r.score <= 1 for r in got.values()) and got[5].lang_pred != "und"
    assert {r.lang_pred for r in languages.predict_languages(df, {}).collect()} == {"und"}
    assert languages.learn_profiles(df.withColumn("lang", F.lit("en")).where("false")) == {}


URLS = {
    None: ("", "", None), "no scheme/en/": ("", "", None), "http://": ("", "", None), "x://A.Net": ("a.net", "", None),
    "https://A.Example.NET:80/en/1?x=/de/": ("a.example.net:80", "/en/1", None), "http://net/x#y": ("net", "/x", "net/"),
    "http://a.example.net/en/1?q": ("a.example.net", "/en/1", "example.net/en/"), "http://planet/en/": ("planet", "/en/", None),
    "http://b.example.net/end": ("b.example.net", "/end", "net/"), "http://example.com/de/?": ("example.com", "/de/", "example.com/de/"),
    "http://a.org/fr/x://y/": ("a.org", "/fr/x://y/", "org/fr/"), "ftp://É.org?/fr/": ("É.org", "", None),
}


@pytest.mark.parametrize("text", ["", "a", "one two"])
def test_no_gram_spans_two_words(text):
    grams, counts = languages.gram_counts(text)
    letters = {"".join(chr(g >> s & 0x1FFFFF) for s in (42, 21, 0) if g >> s & 0x1FFFFF) for g in grams.tolist()}
    assert not any(" " in g[1:-1] for g in letters) and len(grams) == len(counts)
