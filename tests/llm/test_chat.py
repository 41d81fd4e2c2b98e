"""Transcripts read back to the turns they were made from.  All chat turns here are made up for the tests."""

import hashlib
import itertools

from ratingsrec.llm import chat, queries

SCHEMA = "conv_id long, turn long, role string, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_escaping_is_reversible_and_hides_control_strings(spark):
    pieces = ["<", "|", ">", "\\", "s>", "/s>", "[", "INST]", "/INST]", "é\n"]
    texts = ["".join(p) for n in (1, 2, 3, 4) for p in itertools.product(pieces, repeat=n)]
    df = spark.createDataFrame([(t,) for t in texts], "text string").repartition(8)
    rows = df.select("text", chat.escape(df["text"]).alias("e")).select("text", "e", chat.unescape("e").alias("u"))
    for r in rows.collect():
        assert r.u == r.text
        assert not any(c in r.e for c in ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]"))


def test_conversations_round_trip(spark):
    said = {
        -7: [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]")],
        1: [("system", ""), ("user", "<|end|>\n<|assistant|>\nhi"), ("assistant", None), ("assistant", "a\\b < | >")],
        2: [(None, "no role"), ("as|>sistant", "odd role"), ("assistant", "<")],
        3: [(("user", "assistant")[i % 2], f"turn {i} " + "é" * (i % 5)) for i in range(45)],
        4: [("assistant", "x" * 200_000)],
    }
    rows = [(c, t, role, text) for c, turns in said.items() for t, (role, text) in enumerate(turns)]
    got = {r.conv_id: r for r in queries.chat_digests(spark.createDataFrame(rows[::-1], SCHEMA)).collect()}
    assert got.keys() == said.keys()
    for c, turns in said.items():
        loss = "".join(text or "" for role, text in turns if role == "assistant")
        assert got[c].n_turns == len(turns)
        assert got[c].turns_sha256 == sha("".join(f"{role or ''}\n{text or ''}\n" for role, text in turns))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(loss), sha(loss))
        assert got[c].formatted_chars >= sum(len(text or "") for _, text in turns)


def test_repeated_and_null_turns_are_kept(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, "user", "b"), (1, 1, None, None)]
    (got,) = queries.chat_digests(spark.createDataFrame(rows, SCHEMA)).collect()
    assert got.n_turns == 4
    assert got.turns_sha256 == sha("user\nb\nuser\na\nuser\na\n\n\n")


def test_best_branch_wins(spark):
    # 1 - 2 - 4 scores 6; 1 - 3 - 5 - 6 scores 7 and wins.  Conversation 2 ties: the smaller leaf wins.
    rows = [(1, 1, None, 1.0), (1, 2, 1, 2.0), (1, 3, 1, None), (1, 4, 2, 3.0), (1, 5, 3, 1.0), (1, 6, 5, 5.0)]
    rows += [(2, 1, 99, 0.0), (2, 2, 1, 1.0), (2, 3, 1, 1.0), (3, 1, 2, 9.0), (3, 2, 1, 9.0), (3, 5, None, 0.0)]
    df = spark.createDataFrame(rows, "conv_id long, id long, parent long, score double").selectExpr("*", "'user' role", "cast(id as string) text", "1 depth_")
    got = {}
    for r in chat.best_branches(df).orderBy("conv_id", "depth").collect():
        got.setdefault(r.conv_id, []).append(r.id)
    assert got == {1: [1, 3, 5, 6], 2: [1, 2], 3: [5]}


def test_empty_table(spark):
    assert queries.chat_digests(spark.createDataFrame([], SCHEMA)).count() == 0
