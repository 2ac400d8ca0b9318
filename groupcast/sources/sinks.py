"""Writing results to plain Parquet tables that are replaced tag by tag.

Published forecasts are tagged by ``BudgetCase``, predictions by ``job_id`` and
the model registry by ``model_version``; each table is partitioned by its tag.
A tag's new rows are written beside the old ones, which Spark deletes only
once every new row is written.  So a write that fails leaves the old rows, other
tags are never touched, and any reader of Parquet sees the table as it is.

One job at a time may write to a tag.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groupcast.session import scratch_path

# Characters Spark escapes in partition directory names, besides control characters.
_ESCAPED = set('"#%\'*/:=?\\{[]^')


def escape_partition_value(value) -> str:
    text = str(value)
    return "".join(f"%{ord(c):02X}" if c in _ESCAPED or ord(c) < 0x20 or ord(c) == 0x7F else c for c in text)


def partition_dir(table: str, column: str, value) -> str:
    return table.rstrip("/") + f"/{column}={escape_partition_value(value)}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this package created earlier in the same run."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def replace_tags(rows: DataFrame, table: str, column: str, values: list) -> None:
    """Make ``rows`` the whole content of the tags ``column`` = each of ``values``; other tags stay.

    ``rows`` hold ``column``, and no other tag.  A tag without rows ends up
    empty.  Creates the table on first use.
    """
    counts = Observation()
    tag = F.col(column)
    observed = rows.observe(counts, *(F.count_if(tag == F.lit(value)).alias(f"tag_{at}") for at, value in enumerate(values)))
    observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(table)
    for at, value in enumerate(values):
        if not counts.get[f"tag_{at}"]:
            drop_partition(rows.sparkSession, table, column, value)


def replace_partition(df: DataFrame, table: str, column: str, value, check: Callable[[DataFrame], None] | None = None) -> None:
    """Make ``df`` the whole content of tag ``column = value``; other tags stay.

    Creates the table on first use.  ``df`` may or may not carry ``column``.
    ``check``, if given, is called with the rows before they are written to the
    table; raising there leaves it unchanged.
    """
    rows = df.withColumn(column, F.lit(value))
    staged = None
    if check is not None:
        staged = scratch_path(df.sparkSession, "staged")
        rows.write.parquet(staged)
        rows = df.sparkSession.read.schema(rows.schema).parquet(staged)
    try:
        if check is not None:
            check(rows)
        replace_tags(rows, table, column, [value])
    finally:
        if staged:
            delete_path(df.sparkSession, staged)


def drop_partition(spark: SparkSession, table: str, column: str, value) -> None:
    """Delete every row of tag ``column = value`` for good; a tag without rows changes nothing."""
    folder = partition_dir(table, column, value)
    if path_exists(spark, folder):
        kept = spark.read.parquet(folder).schema
        spark.createDataFrame([], kept).write.mode("overwrite").parquet(folder)


def append_rows(df: DataFrame, table: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(table)


def read_partitioned(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Read a tagged table with its declared schema; empty if it does not exist yet."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table).select(*[field.name for field in schema.fields])
