"""Hash sampling, splitting, dense dictionaries and skew-safe lookups."""

from __future__ import annotations

import hashlib

from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from ratingsrec.functions.columns import unit_hash
from ratingsrec.operators.encoding import build_dictionaries, build_dictionary, global_position, lookup_by_index, lookup_index
from ratingsrec.operators.sampling import label_split, sample_by_key, split_by_key


def _unit(tag: str, key: str, seed: int = 42) -> float:
    return int(hashlib.md5(f"{tag}:{seed}:{key}".encode()).hexdigest()[:8], 16) / 2**32


def test_unit_hash_matches_md5_definition(spark):
    keys = ["a", "abc ", "Ünïcode-ключ", "", "x" * 500]
    df = spark.createDataFrame([(k,) for k in keys], "review_id string")
    got = {r["review_id"]: r["h"] for r in df.select("review_id", unit_hash("sample", "review_id").alias("h")).collect()}
    for k in keys:
        assert abs(got[k] - _unit("sample", k)) < 1e-15


def test_sample_and_split_ignore_partitioning(spark):
    df = spark.range(5000).select(F.concat(F.lit("r"), F.col("id").cast("string")).alias("review_id"))
    a = {r[0] for r in sample_by_key(df, 0.5).collect()}
    b = {r[0] for r in sample_by_key(df.repartition(7), 0.5).collect()}
    assert a == b and 2200 < len(a) < 2800
    train, test = split_by_key(df.repartition(3), 0.8)
    tr, te = {r[0] for r in train.collect()}, {r[0] for r in test.collect()}
    assert not tr & te and len(tr) + len(te) == 5000
    labelled = {r[0]: r[1] for r in label_split(df, 0.8).collect()}
    assert {k for k, v in labelled.items() if v == "train"} == tr


def test_copies_share_sample_fate(spark):
    rows = [("same", i) for i in range(20)] + [("other", i) for i in range(20)]
    df = spark.createDataFrame(rows, "review_id string, version int")
    kept = sample_by_key(df, 0.5).groupBy("review_id").count().collect()
    assert all(r["count"] == 20 for r in kept)


def test_dictionary_ties_by_code_point(spark):
    df = spark.createDataFrame([(k,) for k in ["b", "a", "c", "c", "B"]], "user_id string")
    got = {r["user_id"]: (r["user_no"], r["n_reviews"]) for r in build_dictionary(df, "user_id", "user_no").collect()}
    assert got == {"c": (0, 2), "B": (1, 1), "a": (2, 1), "b": (3, 1)}


def test_dictionary_keeps_trailing_blanks_and_skips_nulls(spark):
    df = spark.createDataFrame([("abc",), ("abc ",), ("abc ",), (None,)], "user_id string")
    got = {r["user_id"]: r["user_no"] for r in build_dictionary(df, "user_id", "user_no").collect()}
    assert got == {"abc ": 0, "abc": 1}


def test_dictionary_matches_string_indexer_and_is_dense(spark):
    rows = [(f"u{(i * 7919) % 613}",) for i in range(6000)] + [("hot",)] * 2000
    df = spark.createDataFrame(rows, "user_id string").repartition(5)
    ours = build_dictionary(df, "user_id", "user_no", partitions=6)
    got = {r["user_id"]: r["user_no"] for r in ours.collect()}
    assert sorted(got.values()) == list(range(len(got)))
    model = StringIndexer(inputCol="user_id", outputCol="idx", stringOrderType="frequencyDesc").fit(df)
    assert {label: i for i, label in enumerate(model.labels)} == got


def test_global_position_over_many_partitions(spark):
    df = spark.range(0, 3000).select((F.col("id") * 37 % 3001).alias("v"))
    got = global_position(df, [F.col("v").desc()], "pos", start=1, partitions=9).collect()
    ordered = sorted(got, key=lambda r: r["pos"])
    assert [r["pos"] for r in ordered] == list(range(1, 3001))
    assert [r["v"] for r in ordered] == sorted((r["v"] for r in got), reverse=True)


def test_sliced_lookup_equals_plain_join(spark):
    # One id carries most rows, as a dominant business would.
    rows = [("hot", i) for i in range(3000)] + [(f"k{i % 50}", i) for i in range(500)] + [(None, -1), ("missing", -2)]
    df = spark.createDataFrame(rows, "key string, n int")
    dictionary = build_dictionary(df, "key", "no")
    # A limit of 0 forces the sliced shuffle join; the default broadcasts these small tables.
    for how in ("inner", "left"):
        plain = df.join(dictionary.select("key", "no"), "key", how)
        for limit in (0, 1000):
            ours = lookup_index(df, dictionary, "key", "no", how=how, slices=4, broadcast_limit=limit)
            assert sorted(ours.select("key", "n", "no").collect(), key=repr) == sorted(plain.select("key", "n", "no").collect(), key=repr)
    table = dictionary.select("no", F.col("key").alias("name"))
    indexed = lookup_index(df, dictionary, "key", "no", how="left")
    for how in ("inner", "left"):
        plain = indexed.join(table, "no", how)
        for limit in (0, 1000):
            ours = lookup_by_index(indexed, table, "no", how=how, slices=5, broadcast_limit=limit)
            assert sorted(ours.select("n", "no", "name").collect(), key=repr) == sorted(plain.select("n", "no", "name").collect(), key=repr)


def test_dictionaries_built_together_equal_one_by_one(spark):
    rows = [(f"u{i % 37}", f"b{(i * 7) % 11}") for i in range(900)] + [("u1", None), (None, "b0")]
    df = spark.createDataFrame(rows, "user_id string, business_id string")
    users, businesses = build_dictionaries(df, [("user_id", "user_no"), ("business_id", "business_no")])
    assert sorted(users.collect()) == sorted(build_dictionary(df, "user_id", "user_no").collect())
    assert sorted(businesses.collect()) == sorted(build_dictionary(df, "business_id", "business_no").collect())
