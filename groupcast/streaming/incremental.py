"""Merging newly loaded feed lines into a stored monthly totals table.

The stored table is versioned: each merge writes a complete new version
folder and then appends one row to the table's ``_state`` log (version and
the load-time watermark merged so far).  Readers follow the newest state row,
so a merge that stops half way is invisible, and the old version stays
readable while the new one is written.

A merge takes the lines loaded after the stored watermark, sums them per
(ten keys, month), adds the sums to existing rows or inserts new rows, and
recomputes ``hist_cnt``, ``historial_period`` and ``st_date``.  Because the
watermark moves with every merge, applying the same batch again adds
nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groupcast.operators.panel import eligible_records
from groupcast.session import scratch_path
from groupcast.settings import KEY_COLS, MONTH, RunSettings
from groupcast.sources.sinks import append_rows, path_exists
from groupcast.sources.tables import SCHEMAS, read_table

STATE_SCHEMA = T.StructType(
    [
        T.StructField("version", T.IntegerType()),
        T.StructField("watermark", T.TimestampNTZType()),
        T.StructField("merged_at", T.TimestampNTZType()),
    ]
)
MONTHLY_COLS = [*KEY_COLS, MONTH, "tot_expiration_units", "tot_renewal_units", "hist_cnt", "st_date", "historial_period"]


def _state(spark: SparkSession, table: str):
    log = table.rstrip("/") + "/_state"
    if not path_exists(spark, log):
        return None
    return spark.read.schema(STATE_SCHEMA).parquet(log).orderBy(F.desc("version")).first()


def read_monthly(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of the stored monthly table."""
    state = _state(spark, table)
    if state is None:
        raise FileNotFoundError(f"no stored monthly table at {table}")
    return spark.read.parquet(f"{table.rstrip('/')}/v={state['version']}").select(*MONTHLY_COLS)


def finish_monthly(totals: DataFrame, cutoff: dt.date) -> DataFrame:
    """Add history flag, per-key history count and earliest month to (keys, month, totals) rows."""
    hist = F.col(MONTH) < F.lit(cutoff)
    rows = totals.select(
        *KEY_COLS,
        MONTH,
        F.col("tot_expiration_units").cast("bigint").alias("tot_expiration_units"),
        F.when(hist, F.col("tot_renewal_units")).cast("bigint").alias("tot_renewal_units"),
        hist.cast("int").alias("historial_period"),
    )
    rows = rows.withColumn("hist_cnt", F.sum(F.when(F.col("historial_period") == 1, 1)).over(Window.partitionBy(*KEY_COLS)).cast("bigint"))
    return rows.withColumn("st_date", rows.select(F.min(MONTH)).scalar()).select(*MONTHLY_COLS)


def merge_lines(lines: DataFrame, table: str, settings: RunSettings, upto: dt.datetime | None = None) -> DataFrame:
    """Merge lines loaded after the stored watermark (and not after ``upto``) into the table."""
    spark = lines.sparkSession
    state = _state(spark, table)
    batch = lines
    if state is not None:
        batch = batch.filter(F.col("loaded_at") > F.lit(state["watermark"]))
    if upto is not None:
        batch = batch.filter(F.col("loaded_at") <= F.lit(upto))
    # Over all lines, so that a batch without an eligible one is not read again.
    watermark = batch.agg(F.max("loaded_at")).first()[0]
    if watermark is None:
        return read_monthly(spark, table) if state is not None else _empty(spark)
    renewed = F.when(F.col(MONTH) < F.lit(settings.cutoff), F.col("renewal_units"))
    sums = eligible_records(batch, settings).groupBy(*KEY_COLS, MONTH).agg(
        F.sum("expiration_units").alias("tot_expiration_units"), F.sum(renewed).alias("tot_renewal_units")
    )
    if state is not None:
        stored = read_monthly(spark, table).select(*KEY_COLS, MONTH, "tot_expiration_units", "tot_renewal_units")
        sums = stored.unionByName(sums).groupBy(*KEY_COLS, MONTH).agg(
            F.sum("tot_expiration_units").alias("tot_expiration_units"), F.sum("tot_renewal_units").alias("tot_renewal_units")
        )
    version = 1 if state is None else state["version"] + 1
    finish_monthly(sums, settings.cutoff).write.mode("overwrite").parquet(f"{table.rstrip('/')}/v={version}")
    record = spark.createDataFrame([(version, watermark, dt.datetime.now().replace(microsecond=0))], STATE_SCHEMA)
    append_rows(record, table.rstrip("/") + "/_state")
    return read_monthly(spark, table)


def _empty(spark: SparkSession) -> DataFrame:
    fields = {f.name: f for f in SCHEMAS["renewal_records"].fields}
    schema = T.StructType(
        [fields[c] for c in KEY_COLS + [MONTH]]
        + [
            T.StructField("tot_expiration_units", T.LongType()),
            T.StructField("tot_renewal_units", T.LongType()),
            T.StructField("hist_cnt", T.LongType()),
            T.StructField("st_date", T.DateType()),
            T.StructField("historial_period", T.IntegerType()),
        ]
    )
    return spark.createDataFrame([], schema)


def incremental_monthly_refresh(
    spark: SparkSession, folder: str, table: str | None = None, watermark: str = "2024-04-03 06:00:00", settings: RunSettings | None = None
) -> DataFrame:
    """Build the stored monthly table as the feed stood at ``watermark``, then merge every later line."""
    settings = settings or RunSettings()
    table = table or scratch_path(spark, "monthly-store")
    lines = read_table(spark, folder, "renewal_records")
    merge_lines(lines, table, settings, upto=dt.datetime.fromisoformat(watermark))
    return merge_lines(lines, table, settings)
