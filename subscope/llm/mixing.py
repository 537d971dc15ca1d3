"""Mixing sources to target weights.

Every document gets a hash-random key.  The documents of a source, in key
order, are taken until the source's budget of words is spent; a budget above
the source's size starts another epoch.  The prefix sums run over ranges of
the key first and over single documents only in the one range that the cut
falls into, so a source that holds a third of all rows is never in one task,
and the cut itself is one key per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscope.llm.tables import materialise
from subscope.llm.words import WORD

# Key ranges per source over which totals are summed before the cut.
RANGES = 4096


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per source: ``source``, ``source_size``.  The sources
    by code point, null last, take the ``weights`` in turn and divide ``share``
    times the total.  A target stops at ``most`` times the source's size, and
    what is cut off goes to the others by weight.  Filling the sources in order
    of size per weight gives that result in one pass.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    rank = (F.row_number().over(order) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (rank + 1).cast("int")).cast("double"))
    weighted = weighted.withColumn("limit", most * F.col("source_size"))
    fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = fill.rowsBetween(0, Window.unboundedFollowing)
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (
        share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    ) / F.sum("weight").over(rest)
    levelled = weighted.withColumn("level", level)
    # The first source that its limit does not hold back sets everyone's level.
    free = F.min(F.when(F.col("limit") / F.col("weight") >= F.col("level"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)
    target = F.least(F.col("limit"), F.coalesce(F.col("weight") * free["level"], F.col("limit")))
    return levelled.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: list[int],
    share: float = 1.0,
    most: float = 2.0,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """One row per input row: ``doc`` (the row itself), its ``size`` in words,
    ``source_size``, the source's ``target`` and ``copies``, how often the mix
    takes the document.

    A document is taken whole, ``copies`` is at most ``most`` rounded up, and a
    source misses its target by at most half a document.  The same seed gives
    the same mix.  A null text has no words and follows its source; rows that
    are equal in ``key`` share one place in the order; a null source is a
    source of its own.
    """
    place = F.when(F.col(key).isNotNull(), F.xxhash64(F.lit(seed), F.col(key))).otherwise(F.xxhash64(F.lit(seed), F.col(text)))
    rows = docs.select(F.struct("*").alias("doc"), F.col(source).alias("source"), F.col(text).alias("text"), place.alias("place"))
    rows = rows.withColumn("range", F.shiftright("place", 64 - RANGES.bit_length() + 1))
    # Texts stay where they are read: only word counts are shuffled, and the
    # tables they meet have one row per source or range, which Spark broadcasts
    # as long as they are small.
    counted = rows.select("source", "range", "place", word_count(F.col("text")).alias("size"))
    ranges = materialise(counted.groupBy("source", "range").agg(F.sum("size").alias("words")), "mix-ranges")
    sizes = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    plan = source_targets(sizes, weights, share, most).withColumn("epochs", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)))
    plan = plan.withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size"))
    by_range = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    sums = ranges.withColumn("end", F.sum("words").over(by_range)).withColumn("begin", F.col("end") - F.col("words"))
    cut = sums.alias("s").join(plan.alias("p"), F.expr("s.source <=> p.source"), "right")
    inside = F.expr("p.budget > s.begin AND p.budget <= s.end")
    # One row per source: its plan and the range that the cut falls into.
    cut = cut.groupBy("p.source", "p.source_size", "p.target", "p.epochs", "p.budget").agg(
        F.max(F.when(inside, F.struct("s.range", "s.begin"))).alias("at")
    )
    cut = materialise(cut.select("source", "source_size", "target", "epochs", "budget", "at.range", "at.begin"), "mix-cuts")
    near = counted.alias("r").join(cut.alias("c"), F.expr("r.source <=> c.source AND r.range = c.range"))
    near = near.groupBy("r.source", "r.place", "c.begin", "c.budget").agg(F.sum("r.size").alias("size"))
    by_place = Window.partitionBy("source").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("begin") + F.sum("size").over(by_place) - F.col("size") / 2
    last = near.withColumn("middle", middle).groupBy("source").agg(F.max(F.when(F.col("middle") <= F.col("budget"), F.col("place"))).alias("last"))
    cuts = cut.alias("c").join(last.alias("l"), F.expr("c.source <=> l.source"), "left")
    cuts = materialise(cuts.select("c.source", "c.source_size", "c.target", "c.epochs", "c.range", "l.last"), "mix-cuts")
    taken = F.coalesce(F.when(F.col("r.range") == F.col("k.range"), F.col("r.place") <= F.col("k.last")).otherwise(F.col("r.range") < F.col("k.range")), F.lit(False))
    return rows.alias("r").join(cuts.alias("k"), F.expr("r.source <=> k.source")).select(
        "r.doc",
        word_count(F.col("r.text")).alias("size"),
        "k.source_size",
        "k.target",
        (F.col("k.epochs") + taken.cast("long")).alias("copies"),
    )


def repeat_taken(mix: DataFrame) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it."""
    copies = F.array_repeat(F.lit(True), F.col("copies").cast("int"))
    return mix.select("doc", F.explode(copies)).select("doc.*")
