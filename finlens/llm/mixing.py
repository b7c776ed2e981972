"""Mixing the documents of several sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finlens.llm.running import running_total
from finlens.llm.scratch import stored

MAX_REPEATS = 3


def count_words(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Gives the distinct values of ``source``, by code point and null last, the weights in turn."""
    listed = sources.select("source").distinct().withColumn("one", F.lit(1))
    numbered = running_total(listed, [F.col("source").asc_nulls_last()], "one", "number")
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.col("number") - 1) % len(weights) + 1).cast("int"))
    return numbered.select("source", turn.cast("double").alias("weight"))


def share_out(sources: DataFrame, budget: int, max_repeats: int = MAX_REPEATS) -> tuple[DataFrame, float]:
    """Splits ``budget`` over ``sources`` (``source_size``, ``weight``) by weight.

    No source gets more than ``max_repeats`` times its size; what it cannot
    take goes to the others by weight. Adds ``target`` and returns the words
    per unit of weight that the unlimited sources get.
    """
    level = 0.0
    while True:
        limited = F.col("source_size") * max_repeats <= F.col("weight") * level
        left, weight = sources.agg(
            F.lit(budget) - F.coalesce(F.sum(F.when(limited, F.col("source_size") * max_repeats)), F.lit(0)),
            F.coalesce(F.sum(F.when(~limited, F.col("weight"))), F.lit(0.0)),
        ).first()
        if not weight or left / weight <= level:
            break
        level = left / weight
    target = F.least(F.col("source_size") * max_repeats, F.col("weight") * level).cast("double")
    return sources.withColumn("target", target), level


def mix_sources(sized: DataFrame, weights: DataFrame, budget: int | None = None, max_repeats: int = MAX_REPEATS, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    ``sized`` has ``doc_id``, ``source`` and ``size``, ``weights`` one row for
    each source. The budget, in the unit of ``size``, is by default the size of
    all documents. Each source's documents are shuffled by a hash and queue up
    ``max_repeats`` times; a document's virtual time is the size of what is
    before it in its queue, and half of its own, divided by the weight. All
    queues are sorted together by virtual time and cut where the budget ends.
    Then each source takes or gives back the one document that brings it
    closest to its target.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (both of
    the source) and ``copies`` (0 to ``max_repeats``), one row per ``doc_id``:
    repeated rows count once, rows without an id are left out. Null is a source
    of its own; empty documents and empty sources are never taken.
    """
    once = sized.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min(F.struct("source", "size")).alias("row"))
    sized = stored(once.select("doc_id", "row.*"))
    if budget is None:
        budget = sized.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_source = totals["source"].eqNullSafe(weights["source"])
    sources = totals.join(weights, by_source).select(totals["source"], "source_size", "weight", F.xxhash64(F.coalesce(totals["source"], F.lit("")), totals["source"].isNull()).alias("queue"))
    sources, level = share_out(stored(sources), budget, max_repeats)

    known = sources.select(F.col("source").alias("_source"), "source_size", "weight", "target", "queue")
    rows = sized.join(known, sized["source"].eqNullSafe(known["_source"])).drop("_source").withColumn("shuffled", F.xxhash64(F.lit(seed), "doc_id"))
    queued = running_total(rows, [F.col("shuffled"), F.col("doc_id")], "size", "passed", within="queue")
    queued = queued.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
    time = (F.col("turn") * F.col("source_size") + F.col("passed") - F.col("size") / 2) / F.col("weight")
    sorted_out = running_total(queued.withColumn("time", time), [F.col("time"), F.col("doc_id"), F.col("turn")], "size", "spent")
    taken = (F.col("size") > 0) & (F.col("spent") - F.col("size") / 2 <= budget)
    of_source = ["queue", "source", "source_size", "target"]
    return _settle(stored(sorted_out.groupBy("doc_id", "size", *of_source).agg(F.sum(taken.cast("int")).alias("copies"))), max_repeats)


def _settle(mixed: DataFrame, max_repeats: int) -> DataFrame:
    """Moves each source by the one document that best closes the gap to its target."""
    gaps = mixed.groupBy("queue").agg((F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("gap"))
    step = F.signum("gap").cast("int")
    open_to_it = (F.col("copies") + step).between(0, max_repeats) & (F.col("size") > 0) & (F.abs(F.abs("gap") - F.col("size")) < F.abs("gap"))
    best = F.min(F.struct(F.abs(F.abs("gap") - F.col("size")), "doc_id", step.alias("step"))).alias("best")
    moves = mixed.join(gaps, "queue").filter(open_to_it).groupBy("queue").agg(best).select("best.doc_id", "best.step")
    copies = F.col("copies") + F.coalesce("step", F.lit(0))
    return mixed.join(moves, "doc_id", "left").select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))
