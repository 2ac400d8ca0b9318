"""Mixing text sources to target weights by weighted sampling without replacement.

Each source gets a word budget.  It first goes through all its documents as
often as the budget allows; the rest is a weighted sample (Efraimidis and
Spirakis): every document draws an exponential key, divided by its quality, and
documents are taken in the order of their keys until the budget is spent.

Everything is a DataFrame expression.  Keys are summed within buckets of equal
expected size and the bucket totals across them, so a source of any size is
sorted in pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groupcast.llm.text import WORD
from groupcast.session import checkpoint_root

#: Quality counts in steps of one over this.
STEPS = 10


def word_count(text: Column) -> Column:
    """Words of a text; none if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def clean_share(text: Column) -> Column:
    """Share of a text's characters that are letters, digits, spaces or common punctuation: a cheap measure of its quality."""
    clean = F.length(F.regexp_replace(text, r"[^\p{L}\p{N}\s.,;:'-]", ""))
    return F.coalesce(F.try_divide(clean, F.length(text)), F.lit(1.0))


def source_targets(totals: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Word budget of each source, from its total ``source_size``.

    Sources in code-point order, null last, take the weights in turn.  The
    budgets add up to ``share`` times all sizes.  No budget exceeds ``most``
    times its source; what is above is shared out among the others by weight.
    That ends where every source has the smaller of its limit and its weight
    times one common level, and the level is found from the sources in the
    order in which they reach their limits.
    """
    # One row per source in each of these windows.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(place, F.lit(len(weights))) + 1).cast("int"))
    sources = totals.withColumn("weight", weight).withColumn("limit", F.col("source_size") * most)
    # The first source that does not reach its limit sees the level; later ones see a lower one.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * share - full) / others
    sources = sources.withColumn("level", F.when(level <= F.col("limit") / F.col("weight"), level))
    level = F.coalesce(F.max("level").over(everything), F.lit(float("inf")))
    return sources.select("source", "source_size", "rows", "qualities", F.least("limit", F.col("weight") * level).alias("target"))


def mix(documents: DataFrame, quality: Column, weights: list[float], share: float = 1.5, most: float = 2.0, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", seed: int = 0, bucket: int = 2000) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, copies.

    ``size`` is the number of words.  ``quality`` is a weight above 0 and up to
    1; a document of double the quality is taken earlier on average.  Copies
    differ by at most one within a source, and never exceed ``most`` rounded
    up.  Each source's taken words are off its target by half a document at
    most.  A null source is a source of its own; a null text has no words.  The
    same rows give the same mix on every run; rows that share an id share the
    draw.
    """
    checkpoint_root(documents.sparkSession)
    step = F.greatest(F.lit(1), F.least(F.lit(STEPS), F.ceil(F.coalesce(quality, F.lit(1.0)) * STEPS))).cast("int")
    rows = documents.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"), step.alias("quality")
    ).checkpoint()
    totals = rows.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.count(F.lit(1)).alias("rows"),
        F.array(*(F.count_if(F.col("quality") == value) for value in range(1, STEPS + 1))).alias("qualities"),
    )
    targets = source_targets(totals, weights, share, most).checkpoint()

    drawn = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / (1 << 52)
    key = -F.log(drawn) * STEPS / F.col("quality")
    # The share of the source's documents with a smaller key, as expected from their qualities.
    smaller = F.aggregate(F.transform("qualities", lambda n, at: n * (1 - F.exp(-F.col("key") * (at + 1) / STEPS))), F.lit(0.0), lambda a, b: a + b) / F.col("rows")
    rows = rows.join(targets, rows["source"].eqNullSafe(targets["source"])).drop(targets["source"]).withColumn("key", key)
    rows = rows.withColumn("bucket", F.floor(smaller * F.ceil(F.col("rows") / bucket)))

    sums = rows.groupBy("source", "bucket").agg(F.sum("size").alias("total"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("source").alias("of"), F.col("bucket").alias("at"), F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("source", "bucket").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("upto", F.sum("size").over(inside))
    rows = rows.join(sums, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("at")))

    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    rest = F.col("target") - epochs * F.col("source_size")
    middle = F.col("before") + F.col("upto") - F.col("size") / 2
    copies = (epochs + F.when(middle < rest, 1).otherwise(0)).cast("long")
    return rows.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))
