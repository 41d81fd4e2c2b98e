"""Format reply trees as chat transcripts with a loss mask.

Messages form trees through their parent ids.  Iterative self-joins, doubling the reach each time, add up scores from
every message to its root; the best-scored leaf names the branch to keep, and further joins along the same jumps
collect that branch.  Each kept branch becomes one transcript.

A turn is written as ``<|role|>``, a line break, the text, ``<|end|>`` and a line break.  Strings in a text or role
that would read as control strings, of this template or of other common ones, get a backslash after their first
character; strings that already look escaped get one more, so unescaping restores every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingsrec.session import ensure_checkpoint_dir

#: First character and continuation of the strings that must not appear inside a text: <| |> <s> </s> [INST] [/INST]
CONTROL = ((r"<", r"(?:\||/?s>)"), (r"\|", r">"), (r"\[", r"/?INST\]"))
ESCAPE = "|".join(rf"(?<={first})(?=\\*{rest})" for first, rest in CONTROL)
UNESCAPE = "|".join(rf"(?<={first})\\(?=\\*{rest})" for first, rest in CONTROL)
END = "<|end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPE, r"\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, UNESCAPE, "")


def reply_chain(turns: DataFrame) -> DataFrame:
    """Messages (conv_id, id, parent, score, role, text) of plain conversations (conv_id, turn, role, text).

    Each row replies to the row before it by turn; rows of equal turn follow each other by role and text, null first.
    """
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select("conv_id", F.row_number().over(by_turn).cast("long").alias("id"), "role", "text").select(
        "conv_id", "id", F.when(F.col("id") > 1, F.col("id") - 1).alias("parent"), F.lit(0.0).alias("score"), "role", "text"
    )


def best_branches(messages: DataFrame) -> DataFrame:
    """The messages of each conversation's best root-to-leaf branch, with their ``depth`` (0 at the root).

    The branch with the highest sum of scores wins; ties go to the smaller leaf id.  A parent that is null or missing
    makes a root, a null score counts as 0, and messages whose parents form a circle belong to no branch.  ids are
    unique in a conversation; of rows that repeat one, all are kept.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    ids = messages.groupBy("conv_id", "id").agg(F.min("parent").alias("parent"), F.max("score").alias("score"))
    known = ids.select("conv_id", F.col("id").alias("parent"), F.lit(True).alias("known"))
    reach = (
        ids.join(known, ["conv_id", "parent"], "left")
        .select(
            "conv_id", "id", F.when(F.col("known"), F.col("parent")).alias("up"),
            F.coalesce("score", F.lit(0.0)).alias("total"), F.lit(0).cast("long").alias("depth"),
        )
        .withColumn("depth", F.col("up").isNotNull().cast("long"))
        .withColumn("jumps", F.array("up"))
        .checkpoint()
    )
    parents = reach.select("conv_id", F.col("up").alias("id")).where("id is not null").distinct()
    longest = reach.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    rounds = 0
    while 2**rounds < longest and reach.where("up is not null").limit(1).count():
        far = reach.select(
            "conv_id", F.col("id").alias("up"), F.col("up").alias("next"),
            F.col("total").alias("more"), F.col("depth").alias("deeper"),
        )
        # Messages that have reached their root wait; only long branches go on.
        reach = reach.where("up is null").union(
            reach.where("up is not null").join(far, ["conv_id", "up"], "left")
            .select(
                "conv_id", "id", F.col("next").alias("up"),
                # The score of a message reached by the jump is in the total from there on, so nothing counts twice.
                (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
                (F.col("depth") + F.coalesce("deeper", F.lit(0))).alias("depth"),
                F.concat("jumps", F.array("next")).alias("jumps"),
            )
        ).checkpoint()
        rounds += 1
    rooted = reach.where("up is null")
    best = (
        rooted.join(parents, ["conv_id", "id"], "left_anti")
        .groupBy("conv_id")
        .agg(F.min(F.struct(-F.col("total"), "id")).alias("leaf"))
        .select("conv_id", F.col("leaf.id").alias("id"))
    )
    branch = best
    for k in reversed(range(rounds + 1)):
        above = branch.join(rooted, ["conv_id", "id"]).select("conv_id", F.get("jumps", F.lit(k)).alias("id"))
        branch = branch.union(above.where("id is not null")).checkpoint()
    return messages.join(branch.join(rooted.select("conv_id", "id", "depth"), ["conv_id", "id"]), ["conv_id", "id"])


def format_branches(messages: DataFrame) -> DataFrame:
    """(conv_id, segments) of each conversation's best branch.

    ``segments`` is an array of (text, loss); the transcript is the segments' text in order, and the loss mask covers
    exactly the segments with ``loss``: the (escaped) assistant texts.  A null text or role is written as empty.  A
    transcript is one value, so a conversation must fit into a row.
    """
    turn = F.struct("depth", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    written = F.transform(
        F.array_sort(F.collect_list(turn)),
        lambda t: F.array(
            F.struct(F.concat(F.lit("<|"), escape(t["role"]), F.lit("|>\n")).alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(t["text"]).alias("text"), (t["role"] == "assistant").alias("loss")),
            F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
        ),
    )
    return best_branches(messages).groupBy("conv_id").agg(F.flatten(written).alias("segments"))


def transcript(segments: Column) -> Column:
    """The formatted text of a conversation."""
    return F.array_join(segments["text"], "")


def read_turns(text: Column) -> Column:
    """Parse a transcript back into its array of (role, text)."""
    turns = F.split(text, r"<\|end\|>\n")
    return F.transform(
        F.slice(turns, F.lit(1), F.size(turns) - 1),
        lambda t: F.struct(
            unescape(F.regexp_extract(t, r"(?s)^<\|(.*?)\|>\n", 1)).alias("role"),
            unescape(F.regexp_replace(t, r"(?s)^<\|.*?\|>\n", "")).alias("text"),
        ),
    )


def read_loss(segments: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
