"""Publishing budget cases and working through requested forecast runs.

The published table is partitioned by ``BudgetCase``; publishing a case
replaces that case only.  Several cases are always forecast from one panel,
so the feed is scanned once however many cases are run; the rows are written
once, partitioned by case, and take the place of the old ones when all are there.
Then each case is marked done in a run log.  After a stop, a rerun redoes only the
cases not yet marked done.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groupcast.operators.panel import CASE, Panel
from groupcast.plans.renewal import (
    PUBLISHED_COLS,
    fitted_table,
    forecast_rows,
    forecast_units,
    ranking_table,
    stage_counts,
    standin_table,
)
from groupcast.session import scratch_path
from groupcast.settings import RunSettings
from groupcast.sources.sinks import append_rows, read_partitioned, replace_partition, replace_tags
from groupcast.sources.tables import SCHEMAS, read_table

PUBLISHED_SCHEMA = SCHEMAS["budget_output"]
RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("budget_case", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("finished_at", T.TimestampNTZType()),
    ]
)


def read_published(spark: SparkSession, table: str) -> DataFrame:
    """The published table, with ``uID`` as int, or as long where kept cases have series numbers that need it."""
    rows = read_partitioned(spark, table, PUBLISHED_SCHEMA).select(*PUBLISHED_COLS)
    beyond_int = (F.col("uID") > 2**31 - 1) | (F.col("uID") < -(2**31))
    return rows.withColumn("uID", F.col("uID").cast("int")) if rows.where(beyond_int).isEmpty() else rows


def publish_cases(rows: DataFrame, table: str, cases: list[int], on_case_done=None) -> None:
    """Replace each listed case of the published table with its rows in ``rows``.

    The rows are computed and written once, and then take the place of the old
    ones case by case; a case without rows ends up empty.  ``on_case_done(case)``
    runs for each case after that.
    """
    replace_tags(rows.withColumn("uID", F.col("uID").cast("bigint")), table, CASE, cases)
    for case in cases:
        if on_case_done:
            on_case_done(case)


def publish_forecast(records: DataFrame, table: str, settings: list[RunSettings], fitted: bool = False) -> DataFrame:
    """Forecast the given cases from one panel and publish each, replacing only those cases; return the table."""
    spark = records.sparkSession
    rows = forecast_rows(Panel(records, settings), fitted).select(*PUBLISHED_COLS)
    publish_cases(rows, table, [s.budget_case for s in settings])
    return read_published(spark, table)


# -- requested runs ---------------------------------------------------------------
def current_requests(runs: DataFrame) -> DataFrame:
    """Each budget case's current request: the latest ``requested_at``, ties to the highest run_id."""
    latest = Window.partitionBy("budget_case").orderBy(F.desc("requested_at"), F.desc("run_id"))
    return runs.withColumn("_rn", F.row_number().over(latest)).filter(F.col("_rn") == 1).drop("_rn")


def request_settings(requests: DataFrame, run_ts: dt.datetime, min_length: int = 10, lookback: int = 6) -> list[tuple[int, RunSettings]]:
    """(run_id, settings) per request row; the requests table is a small control table."""
    rows = requests.select("run_id", "budget_case", "cutoff", "horizon", "valid_months").orderBy("budget_case").collect()
    return [
        (
            r["run_id"],
            RunSettings(
                cutoff=r["cutoff"], horizon=r["horizon"], valid_months=r["valid_months"], min_length=min_length,
                lookback=lookback, budget_case=r["budget_case"], run_ts=run_ts,
            ),
        )
        for r in rows
    ]


def forecast_all_cases(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Every requested budget case forecast in one batch, each with its own settings."""
    run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
    requests = current_requests(read_table(spark, folder, "forecast_runs"))
    settings = [s for _, s in request_settings(requests, run_ts)]
    if not settings:
        return spark.createDataFrame([], PUBLISHED_SCHEMA).withColumn("uID", F.col("uID").cast("int")).select(*PUBLISHED_COLS)
    panel = Panel(read_table(spark, folder, "renewal_records"), settings)
    return forecast_rows(panel, fitted=False).select(*PUBLISHED_COLS)


def resume_runs(records: DataFrame, runs: DataFrame, table: str, run_log: str, run_ts: dt.datetime | None = None, fitted: bool = False) -> DataFrame:
    """Publish every case whose current request is pending or failed and not yet logged done.

    Each finished case is appended to ``run_log`` as done, so a rerun after a
    stop redoes only unfinished cases and a rerun after success does nothing.
    """
    spark = records.sparkSession
    run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
    current = current_requests(runs)
    finished = read_partitioned(spark, run_log, RUN_LOG_SCHEMA).filter(F.col("status") == "done").select("run_id")
    todo = current.filter(F.col("status").isin("pending", "failed")).join(finished, "run_id", "left_anti")
    requests = request_settings(todo, run_ts)
    if requests:
        run_ids = {s.budget_case: run_id for run_id, s in requests}

        def mark_done(case: int) -> None:
            row = [(run_ids[case], case, "done", dt.datetime.now().replace(microsecond=0))]
            append_rows(spark.createDataFrame(row, RUN_LOG_SCHEMA), run_log)

        panel = Panel(records, [s for _, s in requests])
        rows = forecast_rows(panel, fitted).select(*PUBLISHED_COLS)
        publish_cases(rows, table, [s.budget_case for _, s in requests], on_case_done=mark_done)
    return read_published(spark, table)


# -- one forecast run with its side tables -------------------------------------------
def run_forecast(
    records: DataFrame,
    settings: RunSettings,
    published_table: str,
    scores_table: str,
    audit_table: str,
    fitted: bool = True,
) -> DataFrame:
    """Forecast one budget case and write its results, each replacing only this case.

    * ``scores_table``: every competing model's holdout RMSE, rank and fit
      status per series;
    * ``published_table``: champion plus fallback rows, written once;
    * ``audit_table``: row and series counts of every stage.

    The fitted series are checkpointed once, so the model fits run a single
    time for all three outputs.  Returns this case's published rows.
    """
    spark = records.sparkSession
    panel = Panel(records, [settings])
    fits = (fitted_table(panel) if fitted else standin_table(panel)).checkpoint(eager=True)
    case = settings.budget_case
    replace_partition(ranking_table(fits), scores_table, CASE, case)
    rows = forecast_units(fits).select(*PUBLISHED_COLS)
    publish_cases(rows, published_table, [case])
    published = read_published(spark, published_table).filter(F.col(CASE) == case)
    audit = stage_counts(panel, published)
    replace_partition(audit, audit_table, CASE, case)
    return published


def _run_tables(spark: SparkSession, name: str) -> tuple[str, str, str]:
    root = scratch_path(spark, name)
    return root + "/published", root + "/scores", root + "/audit"


def publish_renewal_forecast(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """The budget-case forecast with fitted forecasters, written with its scores and stage audit."""
    return run_forecast(read_table(spark, folder, "renewal_records"), settings or RunSettings(), *_run_tables(spark, "renewal-run"), fitted=True)


def publish_renewal_forecast_standins(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """The budget-case forecast with stand-in forecasters, written with its scores and stage audit."""
    return run_forecast(read_table(spark, folder, "renewal_records"), settings or RunSettings(), *_run_tables(spark, "standin-run"), fitted=False)
