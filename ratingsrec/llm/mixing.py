"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents, repeated up to a limit.  A document's virtual finish time is the number
of words its source has sent up to its end, divided by the source's target, so all sources reach their targets at
virtual time 1.  The documents that are being sent then are cut there.  Sorting all documents by finish time interleaves
the sources evenly, and the mix ends where this order has spent the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingsrec.llm.common import SPACES, running_totals, word_count

WEIGHTS = (3, 1, 2)
BUDGET = 1.5
MAX_EPOCHS = 2


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET, epochs: int = MAX_EPOCHS
) -> DataFrame:
    """(source, source_no, source_size, target) for rows of (source, size).

    Sources are ordered by code point, null last, and take the weights in turn.  They share ``budget`` times all words
    by weight.  No target exceeds ``epochs`` times its source's words; what is left over is shared again by weight.
    Sources that fill up do so in the order of limit / weight, so the shared level follows from running sums over the
    (few) sources.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    by_limit = Window.orderBy("full_at", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    listed = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights) + 1))
        .withColumn("limit", epochs * F.col("source_size"))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("full", F.coalesce(F.sum("limit").over(by_limit), F.lit(0)))
        .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_limit), F.lit(0)))
        .withColumn("level", (budget * F.sum("source_size").over(everything) - F.col("full")) / F.col("open"))
    )
    # The level is final at the first source that it does not fill; without one, every source is full.
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source_no", "level"))).over(everything)
    return listed.withColumn("final", level["level"]).select(
        "source",
        "source_no",
        "source_size",
        F.least(F.col("limit").cast("double"), F.coalesce(F.col("final") * F.col("weight"), F.col("limit"))).alias("target"),
    )


def schedule(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    budget: float = BUDGET,
    epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """One row per document and epoch: doc_id, epoch, size, source_size, target, finish, position, taken.

    ``finish`` is the virtual finish time, and ``position`` counts the words before the document in the order of all finish
    times.  ``taken`` counts the words sent: all of a document that ends by virtual time 1 and within the budget, else the
    first part or nothing.  A null text or source counts as no words and as a source of its own.  Rows repeating a doc_id are
    separate documents.
    """
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    targets = source_targets(sizes, weights, budget, epochs)
    queued = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
        "doc_id", "size", "source_no", "source_size", "target", F.xxhash64("doc_id", F.lit(seed)).alias("place")
    )
    # Every epoch sends the same shuffled queue again, so one running total places all epochs.
    sent = running_totals(queued, "source_no", ["place", "doc_id", "size"], "size", "before")
    sent = sent.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1)))).withColumn(
        "before", F.col("before") + F.col("epoch") * F.col("source_size")
    )
    in_time = F.least(F.col("size"), F.greatest(F.lit(0), F.round("target").cast("long") - F.col("before")))
    timed = sent.withColumn("words", in_time).withColumn(
        "finish", F.try_divide(F.col("before") + F.when(F.col("words") > 0, F.col("words")).otherwise(F.col("size")), F.col("target"))
    )
    # One order of all documents, in which each range of finish times is one task's work.
    timed = timed.drop("before", "place").withColumn("_all", F.lit(0))
    order = ["finish", "source_no", "epoch", "doc_id", "size"]
    total = F.broadcast(targets.agg(F.round(F.sum("target")).cast("long").alias("total")))
    return running_totals(timed, "_all", order, "words", "position").join(total, F.lit(True)).select(
        "doc_id", "epoch", "size", "source_size", "target", "finish", "position",
        F.least(F.col("words"), F.greatest(F.lit(0), F.col("total") - F.col("position"))).alias("taken"),
    )


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word and the blanks after it, without leading blanks."""
    words = F.regexp_extract_all(text, F.lit(f"[^{SPACES}]+[{SPACES}]*"), F.lit(0))
    return F.array_join(F.slice(words, F.lit(1), n), "")


def mix(docs: DataFrame, **settings) -> DataFrame:
    """The mixed documents in training order, with the columns of ``docs``; settings as in ``schedule``.

    A document sent twice gives two rows; the last one of each source may keep its first words only.
    Documents without words are not sent.  doc_id is unique and not null.
    """
    plan = schedule(docs, **settings).where("taken > 0")
    plan = plan.select(
        F.col("doc_id").alias("_doc"), F.col("position").alias("_position"),
        F.col("taken").cast("int").alias("_taken"), (F.col("taken") < F.col("size")).alias("_cut"),
    )
    text = F.when(F.col("_cut"), first_words(docs["text"], F.col("_taken"))).otherwise(docs["text"])
    return (
        docs.join(plan, docs["doc_id"] == plan["_doc"])
        .withColumn("text", text)
        .orderBy("_position")
        .select(*docs.columns)
    )
