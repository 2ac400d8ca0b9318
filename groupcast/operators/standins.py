"""Simple stand-in forecasters, evaluated as Spark array expressions.

Each series arrives as one row with its filled rates ``ys`` ordered by
month.  The three stand-ins need only a few order statistics of a window,
so they run entirely inside the JVM with higher-order functions:

``last``   the window's last value at every step;
``mean``   the window's mean at every step;
``drift``  the line through the window's first and last values, extended:
           ``x_m + h * (x_m - x_1) / (m - 1)``.

A model is scored on a holdout: it is fitted on all but the last
``valid_months`` values and its 1..v step predictions are compared with the
held-out values (RMSE).  It is then refitted on all values and predicts
``horizon`` steps.  The result per model is a struct
``(model, rmse, status, fc)`` like the fitted forecasters produce.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from groupcast.settings import STANDIN_MODELS


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def _predict(model: str, ys: Column, m: Column, steps: Column) -> Column:
    """Predictions for steps 1..``steps`` from a window of the first ``m`` values."""
    last = F.element_at(ys, m)
    if model == "last":
        return F.array_repeat(last, steps)
    if model == "mean":
        return F.array_repeat(_sum(F.slice(ys, F.lit(1), m)) / m, steps)
    if model == "drift":
        first = F.element_at(ys, 1)
        return F.when(
            m > 1,
            F.transform(F.sequence(F.lit(1), steps), lambda h: last + h * (last - first) / (m - 1)),
        )
    raise ValueError(f"unknown stand-in model {model}")


def rmse(actual: Column, predicted: Column) -> Column:
    """Root mean squared error of two equally long arrays."""
    squared = F.zip_with(actual, predicted, lambda a, p: (a - p) * (a - p))
    return F.sqrt(_sum(squared) / F.size(actual))


def standin_fit(model: str, ys: Column, valid: Column, horizon: Column) -> Column:
    """Struct (model, rmse, status, fc) of one stand-in for one series row."""
    n = F.size(ys)
    m = n - valid
    can_score = (m >= 1) & (valid >= 1)
    score = F.when(can_score, rmse(F.slice(ys, m + 1, valid), _predict(model, ys, m, valid)))
    forecast = _predict(model, ys, n, horizon)

    def fit(found: Column) -> Column:
        ok = found["score"].isNotNull() & found["forecast"].isNotNull()
        return F.struct(
            F.lit(model).alias("model"),
            F.when(ok, found["score"]).cast("double").alias("rmse"),
            F.when(ok, F.lit("ok")).otherwise(F.lit("failed: window too short")).alias("status"),
            F.when(ok, found["forecast"]).cast("array<double>").alias("fc"),
        )

    # A lambda's argument is computed once, where a column named several times is computed each time.
    return F.transform(F.array(F.struct(score.alias("score"), forecast.alias("forecast"))), fit)[0]


def standin_fits(ys: Column, valid: Column, horizon: Column, models: list[str] = STANDIN_MODELS) -> Column:
    """Array of per-model fit structs, in ``models`` order."""
    return F.array(*[standin_fit(m, ys, valid, horizon) for m in models])
