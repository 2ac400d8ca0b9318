"""Forecasts from models outside this library: the caller's own code, or text that another system returns.

Either way the forecasts arrive as long rows per series (``uID``), model and
step.  They are gathered into one row per series and join the competition there:
the best model of a series by holdout error turns into renewal units.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groupcast.operators.grouped import apply_ordered
from groupcast.operators.panel import CASE, Panel
from groupcast.plans.renewal import PUBLISHED_COLS, fitted_table, forecast_units, panel_for
from groupcast.settings import FITTED_MODELS, RunSettings

FORECAST_COLS = "uID int, ModelName string, kind string, t int, value double, status string"


# -- the caller's own forecaster ---------------------------------------------------
def custom_fits(p: Panel, name: str, forecast: Callable[[list[float], int, int, int], tuple[float, list[float]]]) -> DataFrame:
    """Run the caller's forecaster on every gated series of a panel with one case.

    ``forecast(rates, first, horizon, valid_months)`` gets a series' filled
    rates in order and the index of the first month to forecast, and returns the
    holdout error and one rate per forecast month.  Returns a row of kind
    'RMSE' and rows of kind 'point'.  If it raises, or returns too few rates or
    anything that is not finite, the series has only its 'RMSE' row, without a
    value, and ``status`` says why.
    """
    rows = p.dense.where("gated").join(F.broadcast(p.bounds.select(CASE, "act_max_t", "horizon", "valid_months")), CASE)
    rows = rows.select(F.col("uID").cast("int").alias("uID"), "t", "renewal_rate", "act_max_t", "horizon", "valid_months")

    def run(series):
        own, first, horizon = series[0]["uID"], series[0]["act_max_t"] + 1, series[0]["horizon"]
        try:
            error, rates = forecast([row["renewal_rate"] for row in series], first, horizon, series[0]["valid_months"])
            values = [float(error), *map(float, rates)]
            if len(values) != horizon + 1 or not np.all(np.isfinite(values)):
                raise ValueError(f"{horizon} finite rates and a finite error are needed")
        except Exception as problem:  # the caller's code may raise anything; other series go on
            yield own, name, "RMSE", None, None, f"failed: {problem}"
            return
        yield own, name, "RMSE", None, values[0], "ok"
        for step, value in enumerate(values[1:]):
            yield own, name, "point", first + step, value, "ok"

    return apply_ordered(rows, run, FORECAST_COLS, ["uID"], ["t"])


def repeat_last_year(rates: list[float], first: int, horizon: int, valid_months: int) -> tuple[float, list[float]]:
    """Each month's rate is that of the same month a year before; needs a year of history before the holdout too."""

    def ahead(known: list[float], steps: int) -> list[float]:
        if len(known) < 12:
            raise ValueError("fewer than twelve months of history")
        return [known[len(known) - 12 + step % 12] for step in range(steps)]

    held = np.array(rates[-valid_months:]) - ahead(rates[:-valid_months], valid_months)
    return float(np.sqrt(np.mean(held * held))), ahead(rates, horizon)


def forecast_custom(
    spark: SparkSession, folder: str, settings: RunSettings | None = None, name: str = "LastYear", forecast: Callable = repeat_last_year
) -> DataFrame:
    """The caller's forecaster on every gated series: holdout error and forecast; by default it repeats the last twelve months."""
    return custom_fits(panel_for(spark, folder, settings), name, forecast).select("uID", "kind", "t", "value")


def renewal_forecast_with(
    spark: SparkSession, folder: str, name: str, forecast: Callable, settings: RunSettings | None = None, models: list[str] = FITTED_MODELS
) -> DataFrame:
    """The renewal forecast with the caller's forecaster competing next to the built-in ``models`` under its own name."""
    p = panel_for(spark, folder, settings)
    return forecast_units(with_outside_fits(fitted_table(p, models), custom_fits(p, name, forecast))).select(*PUBLISHED_COLS[:12], "ModelName", *PUBLISHED_COLS[12:])


# -- forecasts as text ---------------------------------------------------------------
def read_forecasts(returned: DataFrame, p: Panel) -> DataFrame:
    """Typed rows of an outside model's output (``uID``, ``ModelName``, ``t`` as text, ``retval``), for a panel with one case.

    ``t`` is 'RMSE' for a score; for a point it is the month's index, or begins
    with a date in the month.  ``kind`` is null for rows with any other ``t``.
    """
    label = F.trim("t")
    index = F.when(label.rlike(r"^\d+$"), label.try_cast("int"))
    date = F.when(label.rlike(r"^\d{4}-\d{2}-\d{2}(\D|$)"), F.left(label, F.lit(10)).try_cast("date"))
    # One row: the panel's only case.
    rows = returned.join(F.broadcast(p.bounds.select("axis_start")), how="left")
    step = F.coalesce(index, (F.months_between(F.trunc(date, "month"), F.col("axis_start")) + 1).cast("int"))
    kind = F.when(label == "RMSE", "RMSE").when(step.isNotNull(), "point")
    return rows.select("uID", "ModelName", F.col("t").alias("label"), "retval", kind.alias("kind"), step.alias("t"), F.col("retval").cast("double").alias("value"))


def with_outside_fits(series: DataFrame, forecasts: DataFrame) -> DataFrame:
    """The panel's series rows with the models of ``forecasts`` (long rows) added to ``fits``.

    A model without a score never wins.  If a score or a step comes more than
    once, the largest value counts.
    """
    ahead = F.when(F.col("kind") == "point", F.struct("t", "value"))
    models = forecasts.groupBy("uID", "ModelName", "kind", "t").agg(F.max("value").alias("value"))
    models = models.groupBy("uID", "ModelName").agg(F.max(F.when(F.col("kind") == "RMSE", F.col("value"))).alias("rmse"), F.map_from_entries(F.collect_list(ahead)).alias("points"))
    models = models.groupBy(F.col("uID").alias("_uID")).agg(F.collect_list(F.struct("ModelName", "rmse", "points")).alias("_outside"))
    steps = F.sequence(F.lit(1), F.col("horizon"))

    def as_fit(model):
        return F.struct(
            model["ModelName"].alias("model"),
            model["rmse"].alias("rmse"),
            F.when(model["rmse"].isNull(), "failed: no score").otherwise("ok").alias("status"),
            F.transform(steps, lambda step: model["points"][(F.col("act_max_t") + step).cast("int")]).alias("fc"),
        )

    joined = series.join(models, F.col("uID") == F.col("_uID"), "left")
    outside = F.transform("_outside", as_fit)
    fits = F.coalesce(F.concat("fits", outside), outside, F.col("fits")) if "fits" in series.columns else outside
    return joined.withColumn("fits", fits).drop("_uID", "_outside")


def champions_of(returned: DataFrame, p: Panel, quarantine: str) -> DataFrame:
    """Renewal units from the best outside model of each series.

    Unreadable rows go to the table ``quarantine``, and their model doesn't compete for that series.
    """
    rows = read_forecasts(returned, p)
    unreadable = rows.where("kind is null")
    unreadable.select("uID", "ModelName", F.col("label").alias("t"), "retval").write.mode("overwrite").parquet(quarantine)
    readable = rows.join(unreadable.select("uID", "ModelName").distinct(), ["uID", "ModelName"], "left_anti")
    best = forecast_units(with_outside_fits(p.arrays, readable)).where("ModelName is not null")
    return best.select(*PUBLISHED_COLS[:12], "ModelName", *PUBLISHED_COLS[12:])
