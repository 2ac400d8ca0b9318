"""Choosing a forecaster per series, the trailing-mean fallback, published rows.

All choices are row-local: a series row carries every competing model's
score and forecast in one array, so ranking and picking the champion need
no join and no shuffle.  Scores are compared after rounding to 12 decimals
so that last-bit differences in summation order cannot flip a tie; ties go
to the model name that sorts first.  Only finite scores are ranked: a failed
fit (NULL, NaN or infinite RMSE) never wins, and a series without any finite
score falls back to its trailing mean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groupcast.functions.columns import valid_rate
from groupcast.operators.panel import CASE
from groupcast.settings import KEY_COLS, MONTH

ROUNDING = 12


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def _ranked(fits: Column) -> Column:
    """Finite fits as (rounded rmse, model, fc) structs, which order like the rank rule."""
    finite = F.filter(fits, lambda f: _finite(f["rmse"]))
    return F.transform(
        finite,
        lambda f: F.struct(F.round(f["rmse"], ROUNDING).alias("r"), f["model"].alias("model"), f["fc"].alias("fc")),
    )


def champion(fits: Column) -> Column:
    """The best finite fit (struct r, model, fc), or NULL when none is finite."""
    return F.array_min(_ranked(fits))


def with_ranks(fits: Column) -> Column:
    """Each fit struct extended by ``model_rnk``: 1 + models that beat it; NULL if not finite."""
    ranked = _ranked(fits)

    def rank_of(f):
        r = F.round(f["rmse"], ROUNDING)
        better = F.filter(ranked, lambda o: (o["r"] < r) | ((o["r"] == r) & (o["model"] < f["model"])))
        return F.struct(
            f["model"].alias("model"),
            f["rmse"].alias("rmse"),
            f["status"].alias("status"),
            f["fc"].alias("fc"),
            F.when(_finite(f["rmse"]), (F.size(better) + 1).cast("int")).alias("model_rnk"),
        )

    return F.transform(fits, rank_of)


def trailing_mean(ys: Column, lookback: Column) -> Column:
    """Unweighted mean of the last ``lookback`` filled rates (fewer if the series is shorter)."""
    n = F.size(ys)
    start = F.greatest(n - lookback + 1, F.lit(1))
    window = F.slice(ys, start, n - start + 1)
    return F.aggregate(window, F.lit(0.0), lambda acc, x: acc + x) / F.size(window)


def trailing_rates(arrays: DataFrame) -> DataFrame:
    """Per case and series: the trailing mean rate and its valid form (0 when outside [0, 1])."""
    mean = trailing_mean(F.col("ys"), F.col("lookback"))
    return arrays.select(CASE, "uID", mean.alias("mean_rate")).withColumn("valid_rate", valid_rate(F.col("mean_rate")))


def publish_rows(series: DataFrame, rates: Column, extra: list[Column] | None = None) -> DataFrame:
    """Turn each series' predicted ``rates``, one per forecast month, into published units.

    Only months for which the series has expirations are published.  The rate
    is kept if inside [0, 1], else 0, and Renewal = rate x expiries, not rounded.
    """
    # The rates are a column of their own before the explosion, so that they are computed once per series.
    rows = series.select(CASE, "uID", *KEY_COLS, "run_ts", "upcoming", rates.alias("_rates"), *(extra or []))
    kept = [c for c in rows.columns if c != "upcoming"]
    points = rows.select(*kept, F.inline("upcoming"))
    rate = valid_rate(F.get("_rates", F.col("step")))
    return points.select(
        *KEY_COLS,
        MONTH,
        F.col("uID").cast("int").alias("uID"),
        *kept[kept.index("_rates") + 1 :],
        F.lit(1).alias("isPrimaryProduct"),
        F.lit(0).alias("isFreeRevenue"),
        rate.alias("Renewal_rate"),
        F.col("expiries").cast("bigint").alias("expiries"),
        (rate * F.col("expiries")).alias("Renewal"),
        F.col(CASE).cast("int").alias(CASE),
        F.col("run_ts").alias("RunDate"),
    )
