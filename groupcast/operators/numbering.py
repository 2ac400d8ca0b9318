"""Dense 1..N numbering of rows in a global sort order, without a one-task window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.
Here the rows are range-partitioned and sorted instead; the sorted result is
checkpointed so partition boundaries cannot move if a task is recomputed;
each row's number is its partition's offset plus its position inside the
partition.  The offsets come from one count per (group, range partition),
which is bounded by the number of partitions and groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groupcast.session import checkpoint_root


def number_rows(
    df: DataFrame, order_cols: list[str], group_cols: list[str] | None = None, name: str = "uID", partitions: int | None = None, kind: str = "int"
) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order_cols`` order, per group.

    Rows must be distinct on ``group_cols + order_cols`` for the numbering to
    be a rank; NULLs sort first and strings in binary order.  ``partitions``
    fixes the number of partitions of the result, by default Spark's choice;
    ``kind`` is the type of the number, ``long`` for groups beyond two thousand million rows.
    """
    group_cols = list(group_cols or [])
    checkpoint_root(df.sparkSession)
    sort_cols = [F.col(c).asc_nulls_first() for c in group_cols + order_cols]
    ordered = (
        df.repartitionByRange(*([partitions] if partitions else []), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ordered.groupBy("_part", *group_cols).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One row per (range partition, group): bounded by the partition count times the groups.
    numbered = ordered.join(F.broadcast(offsets.select("_part", *group_cols, "_offset", "_first")), ["_part", *group_cols])
    return numbered.withColumn(name, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast(kind)).drop(
        "_part", "_pos", "_offset", "_first"
    )
