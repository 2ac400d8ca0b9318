"""Balanced contiguous shards from global prefix sums of sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groupcast.session import checkpoint_root


def cut_shards(rows: DataFrame, size: Column, order: list[str], shards: int) -> DataFrame:
    """Deal the rows, in the given order, into ``shards`` contiguous runs of nearly equal total size.

    Returns ``row`` (a struct of the input's columns, so that no name can
    clash), ``size``, ``shard`` (from 0) and ``slot`` (the row's place in its
    shard, from 0).  A null size counts as 0.  A shard is off its equal share
    by at most one row's size; there are empty shards if a row is larger than
    the share.  Rows that are equal in ``order`` are put in order by their
    other columns.

    Rows are range-partitioned and numbered within small runs; the totals of the
    runs, summed in order, give every row its global position.  No task sees
    more than a partition.
    """
    checkpoint_root(rows.sparkSession)
    keys = [F.col(f"row.`{name}`") for name in [*order, *(name for name in rows.columns if name not in order)]]
    placed = rows.select(F.struct(*(F.col(f"`{name}`") for name in rows.columns)).alias("row"), F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    # Checkpointed, because a recomputed range partitioning may cut elsewhere.
    placed = placed.repartitionByRange(*keys).withColumn("run", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy("run").orderBy(*keys)
    placed = placed.withColumn("number", F.row_number().over(inside) - 1).withColumn("upto", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    # One row per partition.
    before = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy("run").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("total"))
    everything = Window.partitionBy()
    runs = runs.select(
        "run",
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("total").over(before), F.lit(0)).alias("size_before"),
        F.sum("total").over(everything).alias("all"),
    )
    middle = F.col("size_before") + F.col("upto") - F.col("size") / 2
    placed = placed.join(runs, "run").select(
        "row",
        "size",
        (F.col("rows_before") + F.col("number")).alias("place"),
        F.least(F.lit(shards - 1), F.floor(F.try_divide(middle * shards, F.col("all")))).alias("shard"),
    )
    placed = placed.withColumn("shard", F.coalesce("shard", F.lit(0)).cast("int"))
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(first, "shard").select("row", "size", "shard", (F.col("place") - F.col("first")).alias("slot"))
