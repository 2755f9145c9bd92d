"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the corpus in proportion to its weight, but no
source is repeated more than ``max_epochs`` times: what exceeds that cap is
redistributed by weight over the others until no target is above its cap.  A
source with a target of 2.4 times its size is taken twice in full, and a
seeded selection of its documents, holding the remaining 0.4, a third time.

All of it is DataFrame work.  Targets need only one row per source, and the
selection needs one cut per source on a seeded hash of the document key: sums
over 4096 hash ranges find the range that holds the cut, and only the rows of
that range are ordered, so a source with a third of all rows stays spread out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.llm.words import WORD
from orderstar.session import stage

_RANGE_SHIFT = 52  # the upper 12 bits of a 64-bit hash: 4096 ranges


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ticket(key: Column, seed: int) -> Column:
    """The seeded random number that decides about a document's fractional repetition."""
    return F.xxhash64(F.lit(seed), key)


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ..., ``cycle``, 1, ... for the ``source`` values in code-point order, null last.

    Numbers one row per source, so the window has no more rows than there are sources.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    distinct = sources.select("source").distinct()
    return distinct.withColumn("weight", ((F.row_number().over(order) - 1) % cycle + 1).cast("double"))


def water_fill(sources: DataFrame, max_epochs: int = 3) -> DataFrame:
    """Add ``target`` to (source, weight, source_size): shares of the total size, none above its cap.

    Each round clamps the sources whose share is above ``max_epochs`` times
    their size and raises the level (words per unit of weight) for the rest.
    Only the level, one number, passes the driver.  With nothing left to raise,
    every source is at its cap.
    """
    cap = F.col("source_size") * max_epochs
    total, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level, before = (total or 0) / (weights or 1), None
    while level != before:
        before = level
        clamped = F.col("weight") * F.lit(level) >= cap
        held, free = sources.agg(
            F.sum(F.when(clamped, cap).otherwise(0)), F.sum(F.when(clamped, 0.0).otherwise(F.col("weight")))
        ).first()
        if not free:
            break
        level = max(level, (total - held) / free)
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), cap.cast("double")))


def plan_mix(sizes: DataFrame, weights: DataFrame, max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """How often each source's documents are taken.

    ``sizes`` has (key, source, size), one row per document, and ``weights``
    (source, weight).  Returns one row per source: source_size, target, the
    number of ``whole`` repetitions, where the tickets of one more repetition end
    (``last_range``, ``last_ticket``), and the ``added_ticket`` that fills the
    gap.  Use :func:`copies` to read it.  A null source is a source of its own.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    same = F.col("w.source").eqNullSafe(F.col("t.source"))
    weighted = totals.alias("t").join(weights.alias("w"), same).select("t.source", "source_size", "weight")
    filled = water_fill(stage(weighted, "mix-sources"), max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = filled.withColumn("whole", F.floor(epochs)).withColumn(
        "rest", F.col("target") - F.col("whole") * F.col("source_size")
    )
    sources = stage(sources, "mix-targets")

    drawn = sizes.select("source", "size", ticket(F.col("key"), seed).alias("ticket"))
    drawn = drawn.withColumn("range", F.shiftright("ticket", _RANGE_SHIFT))
    upto = Window.partitionBy("source").orderBy("range")
    ranges = drawn.groupBy("source", "range").agg(F.sum("size").alias("words"))
    ranges = ranges.withColumn("before", F.sum("words").over(upto) - F.col("words"))
    same = F.col("r.source").eqNullSafe(F.col("s.source"))
    cut = (
        ranges.alias("r")
        .join(sources.alias("s"), same)
        .filter(F.col("before") <= F.col("rest"))
        .groupBy("s.source")
        .agg(F.max_by(F.struct("range", "before", "rest"), "range").alias("cut"))
        .select("source", "cut.*")
    )
    cut = stage(cut, "mix-cuts")

    # Within the last range: tickets in order, as long as their words are due.
    same = F.col("d.source").eqNullSafe(F.col("c.source")) & (F.col("d.range") == F.col("c.range"))
    within = drawn.alias("d").join(cut.alias("c"), same).select("d.source", "ticket", "size", "before", "rest")
    within = within.groupBy("source", "ticket", "before", "rest").agg(F.sum("size").alias("words"))
    running = F.sum("words").over(Window.partitionBy("source").orderBy("ticket"))
    within = within.withColumn("held", F.col("before") + running).filter(F.col("held") <= F.col("rest"))
    last = within.groupBy("source").agg(F.max("ticket").alias("last_ticket"), F.max("held").alias("held"))

    plan = sources.alias("s").join(cut.alias("c"), F.col("s.source").eqNullSafe(F.col("c.source")), "left")
    plan = plan.join(last.alias("l"), F.col("s.source").eqNullSafe(F.col("l.source")), "left")
    due = F.col("s.rest") - F.coalesce("held", "before", F.lit(0))
    plan = plan.select(
        *["s.source", "source_size", "target", "whole", F.col("range").alias("last_range"), "last_ticket"], due.alias("due")
    )
    plan = stage(plan, "mix-plan")

    # One more document, the one whose size comes nearest to what is still due.
    free = drawn.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
    free = free.filter(~_drawn(F.col("ticket")) & (F.col("size") > 0) & (F.col("size") < 2 * F.col("due")))
    nearest = F.struct(F.abs(F.col("size") - F.col("due")), F.col("ticket"))
    added = free.groupBy("d.source").agg(F.min_by("ticket", nearest).alias("added_ticket"))
    same = F.col("p.source").eqNullSafe(F.col("a.source"))
    return stage(plan.alias("p").join(added.alias("a"), same, "left").select("p.*", "added_ticket"), "mix-plan")


def _drawn(drawn: Column) -> Column:
    """Whether a ticket is among those up to its source's last one."""
    position = F.shiftright(drawn, _RANGE_SHIFT)
    last = (position == F.col("last_range")) & (drawn <= F.col("last_ticket"))
    return F.coalesce((position < F.col("last_range")) | last, F.lit(False))


def copies(key: Column, seed: int = 17) -> Column:
    """How often the mix takes a document, given its key and its source's row of :func:`plan_mix`."""
    drawn = ticket(key, seed)
    more = _drawn(drawn) | drawn.eqNullSafe(F.col("added_ticket"))
    return (F.col("whole") + F.when(more, 1).otherwise(0)).cast("int")


def mixed_sizes(docs: DataFrame, max_epochs: int = 3, seed: int = 17, cycle: int = 3) -> DataFrame:
    """The mix of (doc_id, text, source) as counts: size, source_size, target and words taken per document.

    Sources weigh as :func:`cyclic_weights` says.  Rows of one doc_id share a
    ticket; empty and null texts have size 0; an empty table gives no rows.
    """
    sizes = docs.select(F.col("doc_id").alias("key"), "source", word_count(F.col("text")).alias("size"))
    sizes = stage(sizes, "mix-sizes")
    plan = plan_mix(sizes, cyclic_weights(sizes, cycle), max_epochs, seed)
    same = F.col("d.source").eqNullSafe(F.col("p.source"))
    return (
        sizes.alias("d")
        .join(plan.alias("p"), same)
        .select(
            F.col("key").alias("doc_id"),
            "size",
            "source_size",
            "target",
            (F.col("size") * copies(F.col("key"), seed)).alias("taken"),
            F.col("d.source").alias("source"),
        )
    )


def mix(docs: DataFrame, max_epochs: int = 3, seed: int = 17, cycle: int = 3) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, with its own columns."""
    sizes = docs.select(F.col("doc_id").alias("key"), "source", word_count(F.col("text")).alias("size"))
    sizes = stage(sizes, "mix-sizes")
    plan = plan_mix(sizes, cyclic_weights(sizes, cycle), max_epochs, seed)
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    taken = rows.join(plan, F.col("row.source").eqNullSafe(plan["source"]))
    taken = taken.withColumn("copy", F.explode(F.array_repeat(F.lit(1), copies(F.col("row.doc_id"), seed))))
    return taken.select("row.*")
