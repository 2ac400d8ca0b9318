"""The largest distance between two distributions, exact at any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groupcast.session import checkpoint_root


def largest_distance(values: DataFrame, by: list[str], value: str, first: str) -> DataFrame:
    """Compare the values of rows where ``first`` is true with those of the others, per group.

    Returns, per group in ``by``, the number and mean of both (``n_first``,
    ``n_other``, ``mean_first``, ``mean_other``) and ``distance``: the largest
    difference, over all values v, between the shares of values up to v.  NULL
    and NaN are left out.  Means of no values and the distance to no values are NULL.

    Equal values are counted before anything moves.  The different values are
    then put in order by ranges and summed range by range, so that no task
    holds a whole group.
    """
    checkpoint_root(values.sparkSession)
    number = F.col(value).cast("double")
    rows = values.select(*by, F.when(~F.isnan(number), number).alias("v"), F.coalesce(F.col(first), F.lit(False)).alias("own"))
    counts = rows.groupBy(*by, "v").agg(
        F.count_if(F.col("own") & F.col("v").isNotNull()).alias("a"), F.count_if(~F.col("own") & F.col("v").isNotNull()).alias("b")
    )
    # Checkpointed, because a recomputed range partitioning may cut elsewhere.
    placed = counts.repartitionByRange(*by, "v").withColumn("range", F.spark_partition_id()).checkpoint()
    ranges = placed.groupBy("range", *by).agg(F.sum("a").alias("sum_a"), F.sum("b").alias("sum_b"))
    everything, before = Window.partitionBy(*by), Window.partitionBy(*by).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        "range",
        *by,
        *(F.coalesce(F.sum(f"sum_{side}").over(before), F.lit(0)).alias(f"before_{side}") for side in "ab"),
        *(F.sum(f"sum_{side}").over(everything).alias(f"n_{side}") for side in "ab"),
    )
    upto = Window.partitionBy("range", *by).orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.select("*", *(F.sum(side).over(upto).alias(f"upto_{side}") for side in "ab")).join(ranges, ["range", *by])
    share = {side: F.try_divide(F.col(f"before_{side}") + F.col(f"upto_{side}"), F.col(f"n_{side}")) for side in "ab"}
    total = {side: F.sum(F.when(F.col(side) > 0, F.col("v") * F.col(side))) for side in "ab"}
    return summed.groupBy(*by).agg(
        F.sum("a").alias("n_first"),
        F.sum("b").alias("n_other"),
        F.try_divide(total["a"], F.sum("a")).alias("mean_first"),
        F.try_divide(total["b"], F.sum("b")).alias("mean_other"),
        F.max(F.abs(share["a"] - share["b"])).alias("distance"),
    )
