"""The whole renewal forecast rerun at past cutoffs, to see how good it has been."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groupcast.functions.columns import valid_rate
from groupcast.operators.panel import CASE, Panel, add_calendar_months
from groupcast.operators.selection import trailing_mean
from groupcast.plans.renewal import fitted_table, forecast_units, records
from groupcast.settings import FITTED_MODELS, KEY_COLS, MONTH, RunSettings

CUTOFFS = ("2022-07-01", "2022-10-01", "2023-01-01", "2023-04-01")
#: Stands for a cutoff after all forecast months, at which their renewals are known.
ACTUAL = 0
#: More months than any series has, so that nothing is fitted.
NEVER = 1_000_000


def past_forecasts(lines: DataFrame, cutoffs: tuple[str, ...], settings: RunSettings, models: list[str] = FITTED_MODELS) -> DataFrame:
    """Forecast and recorded units per cutoff, series and month, where renewals have been recorded.

    All cutoffs, and the recorded units, come from one roll-up of the feed.
    Each cutoff sees the renewals before it only.  Returns ``cutoff``,
    ``months_ahead`` (1 for the cutoff's own month), the ten keys, the month,
    ``forecast_units`` (the best of ``models``, or the trailing mean),
    ``baseline_units`` (the trailing mean) and ``actual_units``.
    """
    past = [settings.with_(cutoff=cutoff, budget_case=at + 1) for at, cutoff in enumerate(cutoffs)]
    end = max((add_calendar_months(run.cutoff, run.horizon) for run in past), default=dt.date(1970, 1, 1))
    p = Panel(lines, [*past, settings.with_(cutoff=end, horizon=0, min_length=NEVER, budget_case=ACTUAL)])
    baseline = trailing_mean(F.col("ys"), F.col("lookback")).alias("mean_rate")
    rows = forecast_units(fitted_table(p, models), [baseline]).where(F.col(CASE) != ACTUAL)
    known = p.series.where(F.col(CASE) == ACTUAL).select(*KEY_COLS, F.inline("months")).where("tot_renewal_units is not null")
    known = known.select(*KEY_COLS, MONTH, F.col("tot_renewal_units").alias("actual_units"))
    cutoff = F.array(*(F.lit(run.cutoff) for run in past))[F.col(CASE) - 1]
    return rows.join(known, [*KEY_COLS, MONTH]).select(
        cutoff.alias("cutoff"),
        (F.months_between(MONTH, cutoff) + 1).cast("int").alias("months_ahead"),
        *KEY_COLS,
        MONTH,
        F.col("Renewal").alias("forecast_units"),
        (valid_rate(F.col("mean_rate")) * F.col("expiries")).alias("baseline_units"),
        "actual_units",
    )


def rolling_backtest(
    spark: SparkSession, folder: str, cutoffs: tuple[str, ...] = CUTOFFS, settings: RunSettings | None = None, models: list[str] = FITTED_MODELS
) -> DataFrame:
    """Errors of the renewal forecast and of the trailing mean by months ahead, at each past cutoff.  Nothing is published."""
    rows = past_forecasts(records(spark, folder), cutoffs, settings or RunSettings(), models)

    def error(units: str):
        return F.try_divide(F.sum(F.abs(F.col(units) - F.col("actual_units"))), F.sum(F.abs(F.col("actual_units")).cast("double")))

    return rows.groupBy("cutoff", "months_ahead").agg(
        F.count(F.lit(1)).alias("series"),
        F.sum("actual_units").cast("bigint").alias("actual_units"),
        F.sum("forecast_units").alias("forecast_units"),
        F.sum("baseline_units").alias("baseline_units"),
        error("forecast_units").alias("forecast_error"),
        error("baseline_units").alias("baseline_error"),
    )


def forecast_ranges(
    spark: SparkSession, folder: str, settings: RunSettings | None = None, cutoffs: tuple[str, ...] = CUTOFFS, models: list[str] = FITTED_MODELS
) -> DataFrame:
    """The renewal forecast per P&L group and month with a low and a high value, from what came of it at past cutoffs.

    A past cutoff's ratio of recorded to forecast units, for the same group and
    the same number of months ahead, counts if units were forecast.
    """
    settings = settings or RunSettings()
    lines = records(spark, folder)
    ratio = F.when(F.sum("forecast_units") > 0, F.sum("actual_units") / F.sum("forecast_units"))
    past = past_forecasts(lines, cutoffs, settings, models).groupBy("PnL_Group", "months_ahead", "cutoff").agg(ratio.alias("ratio"))
    spread = past.groupBy("PnL_Group", "months_ahead").agg(F.min("ratio").alias("least"), F.max("ratio").alias("most"), F.count("ratio").cast("int").alias("cutoffs"))
    ahead = (F.months_between(MONTH, F.lit(settings.cutoff)) + 1).cast("int").alias("months_ahead")
    now = forecast_units(fitted_table(Panel(lines, [settings]), models)).groupBy("PnL_Group", MONTH, ahead)
    now = now.agg(F.sum("expiries").cast("bigint").alias("expiries"), F.sum("Renewal").alias("forecast_units"))
    ends = [(F.col("forecast_units") * F.col(name)).alias(end) for name, end in (("least", "low_units"), ("most", "high_units"))]
    # Groups in published rows are never NULL.
    return now.join(spread, ["PnL_Group", "months_ahead"], "left").select("PnL_Group", MONTH, "expiries", "forecast_units", *ends, F.coalesce("cutoffs", F.lit(0)).alias("cutoffs"))
