"""Fitting the forecasters of ``groupcast.operators.forecasters`` on Spark.

Every gated series is one row holding its filled rates as an array, so a
vectorised pandas UDF receives Arrow batches of many whole series and fits
all requested forecasters in one pass; each series crosses the JVM/Python
boundary once.  Series of one length are fitted together.  Rows stay where they
are: no shuffle is added.

ARIMA alone sees rates rounded half away from zero to three decimals, as
they would be stored in a DECIMAL(7,3) column; a series whose rounded rates
do not fit that type is a failed ARIMA fit.  A failure in one series and
model yields a NULL score, no forecast and a status text for that pair only.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groupcast.operators import forecaster_batches
from groupcast.operators.forecasters import FORECASTERS, FitFailed, holdout_and_forecast
from groupcast.session import ship_package
from groupcast.settings import FITTED_MODELS

_FIT = T.StructType(
    [
        T.StructField("rmse", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("fc", T.ArrayType(T.DoubleType())),
    ]
)

DECIMAL_LIMIT = 10000.0
#: Series fitted together at most, which bounds a task's memory.
TOGETHER = 256


def _round_half_away(y: np.ndarray, digits: int = 3) -> np.ndarray:
    scaled = np.abs(y) * 10**digits
    # Round on the shortest decimal text of each value, as a DECIMAL cast does; it matters near halves only.
    halves = np.abs(scaled % 1 - 0.5) < 1e-4
    scaled[halves] = [float(f"{v:.12g}") for v in scaled[halves]]
    return np.sign(y) * np.floor(scaled + 0.5) / 10**digits


def fit_one(model: str, y: np.ndarray, valid: int, horizon: int) -> tuple[float | None, str, list | None]:
    try:
        if model == "ARIMA":
            y = _round_half_away(y)
            if np.any(np.abs(y) >= DECIMAL_LIMIT):
                raise FitFailed("rate does not fit DECIMAL(7,3)")
        score, fc = holdout_and_forecast(FORECASTERS[model], y, valid, horizon)
        return score, "ok", [float(v) for v in fc]
    except (FitFailed, np.linalg.LinAlgError, ValueError, FloatingPointError) as err:
        return None, f"failed: {err}", None


def fit_together(model: str, ys: np.ndarray, valid: int, horizon: int) -> list[tuple[float | None, str, list | None]]:
    """``fit_one`` for every row of ``ys``."""
    rates = _round_half_away(ys) if model == "ARIMA" else ys
    scores, forecasts = forecaster_batches.holdout_and_forecast(model, rates, valid, horizon)
    fitted = np.isfinite(scores) & np.isfinite(forecasts).all(axis=1)
    if model == "ARIMA":
        fitted &= (np.abs(rates) < DECIMAL_LIMIT).all(axis=1)
    return [
        (float(score), "ok", fc.tolist()) if ok else fit_one(model, y, valid, horizon)
        for ok, score, fc, y in zip(fitted, scores, forecasts, ys)
    ]


def _fit_udf(models: list[str]):
    schema = T.StructType([T.StructField(m, _FIT) for m in models])

    @F.pandas_udf(schema)
    def fit_series(ys: pd.Series, valid: pd.Series, horizon: pd.Series, gate: pd.Series) -> pd.DataFrame:
        out = {m: [None] * len(ys) for m in models}
        alike: dict[tuple[int, int, int], list[int]] = {}
        for i, (y, v, h, g) in enumerate(zip(ys, valid, horizon, gate)):
            if g:
                alike.setdefault((len(y), int(v), int(h)), []).append(i)
        with np.errstate(all="ignore"):
            for (_, v, h), rows in alike.items():
                for at in range(0, len(rows), TOGETHER):
                    some = rows[at : at + TOGETHER]
                    together = np.array([ys.iloc[i] for i in some], dtype=float)
                    for m in models:
                        for i, (rmse, status, fc) in zip(some, fit_together(m, together, v, h)):
                            out[m][i] = {"rmse": rmse, "status": status, "fc": fc}
        return pd.DataFrame(out)

    return fit_series


def fitted_fits(series: DataFrame, models: list[str] = FITTED_MODELS, gate=None) -> DataFrame:
    """Add ``fits``: an array of (model, rmse, status, fc) structs in ``models`` order.

    Rows where ``gate`` is false are not fitted and get NULL ``fits``.
    """
    ship_package(series.sparkSession)
    gate = F.lit(True) if gate is None else gate
    fitted = series.withColumn("_fit", _fit_udf(list(models))(F.col("ys"), F.col("valid_months"), F.col("horizon"), gate))
    fits = F.array(
        *[
            F.struct(
                F.lit(m).alias("model"),
                F.col(f"_fit.{m}.rmse").alias("rmse"),
                F.col(f"_fit.{m}.status").alias("status"),
                F.col(f"_fit.{m}.fc").alias("fc"),
            )
            for m in models
        ]
    )
    return fitted.withColumn("fits", F.when(gate, fits)).drop("_fit")
