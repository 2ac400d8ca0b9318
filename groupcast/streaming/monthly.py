"""Monthly totals kept current while feed lines arrive as a stream.

``monthly_totals_stream`` is a Structured Streaming aggregation of eligible
feed lines per series key and month.  No watermark is set on purpose: a late
line must still update its old month, and the state is exactly the monthly
table (series x months), which stays small next to the feed.

``start_totals_job`` writes each micro-batch's updated rows with
``foreachBatch`` into a table partitioned by batch id.  Rewriting a batch's
partition is idempotent, so a batch replayed after a restart from the
checkpoint cannot be counted twice.  ``current_totals`` reads the newest row
per key and month.

Every ``compact_every`` batches the newest rows are written together, and
readers start from there: they read one whole table and a bounded number of
batches, however long the stream has run.  Folders of earlier batches are no
longer read; the table's owner may clear them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from groupcast.operators.panel import add_calendar_months, line_filter
from groupcast.settings import KEY_COLS, MONTH, RunSettings
from groupcast.sources.sinks import append_rows, partition_dir, path_exists

TOTAL_COLS = [*KEY_COLS, MONTH, "tot_expiration_units", "tot_renewal_units", "lines"]
#: Folders beside the batches: compacted totals, and the log of those that are complete.
COMPACTED, COMPACTED_LOG = "_compacted", "_compacted_log"


def feed_stream(spark: SparkSession, landing: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Feed lines from Parquet files landing in ``landing``, oldest files first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(landing)
    )


def monthly_totals_stream(lines: DataFrame, settings: RunSettings) -> DataFrame:
    """Running sums per (ten keys, month) of eligible lines; renewals hidden from the cutoff on."""
    end = add_calendar_months(settings.cutoff, settings.horizon)
    eligible = lines.filter((F.col(MONTH) < F.lit(end)) & line_filter())
    renewed = F.when(F.col(MONTH) < F.lit(settings.cutoff), F.col("renewal_units"))
    return eligible.groupBy(*KEY_COLS, MONTH).agg(
        F.sum("expiration_units").alias("tot_expiration_units"),
        F.sum(renewed).alias("tot_renewal_units"),
        F.count(F.lit(1)).alias("lines"),
    )


def start_totals_job(totals: DataFrame, target: str, checkpoint: str, available_now: bool = True, compact_every: int = 20) -> StreamingQuery:
    """Start writing updated totals to ``target``; restarts resume from ``checkpoint``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(partition_dir(target, "batch_id", batch_id))
        if (batch_id + 1) % compact_every == 0:
            compact_totals(batch.sparkSession, target, batch_id)

    writer = totals.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def compact_totals(spark: SparkSession, target: str, batch_id: int) -> None:
    """Write the newest totals up to ``batch_id`` as one table; readers use it once its log row exists."""
    if _compacted_batch(spark, target) >= batch_id:  # a batch that is replayed after a restart
        return
    current_totals(spark, target).write.mode("overwrite").parquet(partition_dir(f"{target}/{COMPACTED}", "batch_id", batch_id))
    append_rows(spark.createDataFrame([(batch_id,)], "batch_id long").coalesce(1), f"{target}/{COMPACTED_LOG}")


def _compacted_batch(spark: SparkSession, target: str) -> int:
    """The last batch in the newest compacted table; -1 if there is none."""
    log = f"{target}/{COMPACTED_LOG}"
    return spark.read.schema("batch_id long").parquet(log).agg(F.max("batch_id")).first()[0] if path_exists(spark, log) else -1


def current_totals(spark: SparkSession, target: str) -> DataFrame:
    """The newest totals per key and month across all written batches."""
    if not path_exists(spark, target):
        raise FileNotFoundError(target)
    compacted = _compacted_batch(spark, target)
    rows = spark.read.parquet(target).where(F.col("batch_id") > compacted)
    if compacted >= 0:
        whole = spark.read.parquet(partition_dir(f"{target}/{COMPACTED}", "batch_id", compacted))
        rows = rows.unionByName(whole.withColumn("batch_id", F.lit(compacted)))
    newest = F.max_by(F.struct(*[c for c in TOTAL_COLS if c not in KEY_COLS + [MONTH]]), F.col("batch_id"))
    latest = rows.groupBy(*KEY_COLS, MONTH).agg(newest.alias("t"))
    return latest.select(
        *KEY_COLS,
        MONTH,
        F.col("t.tot_expiration_units").cast("bigint").alias("tot_expiration_units"),
        F.col("t.tot_renewal_units").cast("bigint").alias("tot_renewal_units"),
        F.col("t.lines").cast("bigint").alias("lines"),
    )
