"""Renewal forecasting jobs, each callable as ``job(spark, folder, settings)``.

``folder`` holds the input tables as Parquet files.  Every job builds the
same lazy panel (see ``groupcast.operators.panel``) and returns one of its
views or a result derived from it; nothing is collected to the driver.
Settings default to cutoff 2024-04-01, horizon 12, holdout 3, minimum
filled length 10, lookback 6 and budget case 2024040.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groupcast.functions.columns import any_null
from groupcast.operators.fitting import fitted_fits
from groupcast.operators.panel import CASE, Panel, eligible_records as _eligible
from groupcast.operators.selection import champion, publish_rows, trailing_mean, trailing_rates, with_ranks
from groupcast.operators.standins import standin_fits
from groupcast.settings import FITTED_MODELS, KEY_COLS, MONTH, RunSettings
from groupcast.sources.tables import read_table

PUBLISHED_COLS = [*KEY_COLS, MONTH, "uID", "isPrimaryProduct", "isFreeRevenue", "Renewal_rate", "expiries", "Renewal", CASE, "RunDate"]
MONTHLY_COLS = [*KEY_COLS, MONTH, "tot_expiration_units", "tot_renewal_units", "hist_cnt", "st_date", "historial_period"]


def records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "renewal_records")


def panel_for(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> Panel:
    return Panel(records(spark, folder), [settings or RunSettings()])


# -- preparation ---------------------------------------------------------
def eligible_records(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """Feed lines a forecast may use: inside the run window and flagged as primary,
    paid, non-trial and evaluated; NULL in a tested column drops the line."""
    return _eligible(records(spark, folder), settings or RunSettings())


def prepare_monthly(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """Monthly expiration and renewal totals per ten-column key, renewals hidden from the cutoff on."""
    return panel_for(spark, folder, settings).monthly.select(*MONTHLY_COLS)


def monthly_totals_as_of(spark: SparkSession, folder: str, as_of: str = "2024-04-03 06:00:00", settings: RunSettings | None = None) -> DataFrame:
    """``prepare_monthly`` over the lines loaded by ``as_of`` only, to reproduce an earlier run."""
    recs = records(spark, folder).filter(F.col("loaded_at") <= F.lit(as_of).cast("timestamp_ntz"))
    return Panel(recs, [settings or RunSettings()]).monthly.select(*MONTHLY_COLS)


def month_axis(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """Month index t from the first history month to the horizon's end, with the last history index."""
    return panel_for(spark, folder, settings).axis.select(MONTH, "t", "act_max_t")


def series_ids(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """Every distinct series key, NULL keys and future-only keys included, numbered in key order."""
    return panel_for(spark, folder, settings).series.select(*KEY_COLS, "hist_cnt", "uID")


def renewal_history(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """Observed history months with their renewal rate, for numbered series without NULL keys."""
    return panel_for(spark, folder, settings).history.drop(CASE)


def dense_series(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """Gap-free rate series from each series' first observed month to the last history month."""
    return panel_for(spark, folder, settings).dense.drop(CASE, "gated")


def modelled_series(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """Dense series that pass the filled-length gate."""
    return panel_for(spark, folder, settings).dense.filter("gated").select("uID", "t", "ds", "renewal_rate")


def arima_input(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """ARIMA's input: gated series with rates rounded half away from zero to DECIMAL(7,3).

    A series with a rate that does not fit DECIMAL(7,3) is left out whole.
    """
    p = panel_for(spark, folder, settings)
    storable = p.modelled.filter(~F.exists("ys", lambda x: F.abs(F.round(x, 3)) >= 10000))
    rows = storable.select("uID", "first_t", F.posexplode("ys").alias("_i", "_rate"))
    return rows.select(
        F.col("uID").cast("int").alias("uID"),
        (F.col("first_t") + F.col("_i")).cast("int").alias("t"),
        F.round("_rate", 3).cast("decimal(7,3)").alias("rate"),
    )


# -- fallback ------------------------------------------------------------
def trailing_mean_rates(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """Mean filled rate over each series' last six history months, and its valid form."""
    return trailing_rates(panel_for(spark, folder, settings).arrays).drop(CASE)


def _trailing_mean_steps() -> F.Column:
    """The trailing mean rate for every forecast month."""
    return F.array_repeat(trailing_mean(F.col("ys"), F.col("lookback")), F.col("horizon"))


def trailing_mean_forecast(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """Expected renewals per series and forecast month from every series' trailing mean rate."""
    return publish_rows(panel_for(spark, folder, settings).arrays, _trailing_mean_steps()).select(*PUBLISHED_COLS)


# -- competing forecasters -----------------------------------------------
def _gated() -> F.Column:
    return F.col("n") >= F.col("min_length")


def standin_table(p: Panel) -> DataFrame:
    """Every series row; gated ones carry the stand-ins' fit structs in ``fits``, others NULL."""
    return p.arrays.withColumn("fits", F.when(_gated(), standin_fits(F.col("ys"), F.col("valid_months"), F.col("horizon"))))


def fitted_table(p: Panel, models: list[str] = FITTED_MODELS) -> DataFrame:
    """Every series row; gated ones carry the fitted forecasters' structs, one Python pass per series."""
    return fitted_fits(p.arrays, models, _gated())


def long_fits(fits: DataFrame, model_col: str = "model", step_col: str = "t") -> DataFrame:
    """One 'RMSE' row and one 'point' row per forecast step, per series and model.

    Built with a single explode so the fits are evaluated once.
    """

    def rows_of(f):
        score = F.array(F.struct(f["model"].alias("m"), F.lit("RMSE").alias("kind"), F.lit(None).cast("int").alias("step"), f["rmse"].alias("value")))
        points = F.transform(
            F.coalesce(f["fc"], F.array().cast("array<double>")),
            lambda x, i: F.struct(f["model"].alias("m"), F.lit("point").alias("kind"), (F.col("act_max_t") + i + 1).cast("int").alias("step"), x.alias("value")),
        )
        return F.concat(score, points)

    exploded = fits.select(CASE, "uID", F.explode(F.flatten(F.transform("fits", rows_of))).alias("r"))
    return exploded.select(
        CASE,
        F.col("uID").cast("int").alias("uID"),
        F.col("r.m").alias(model_col),
        F.col("r.kind").alias("kind"),
        F.col("r.step").alias(step_col),
        F.col("r.value").alias("value"),
    )


def standin_forecasts(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """Holdout scores and horizon forecasts of the stand-ins last, mean and drift."""
    return long_fits(standin_table(panel_for(spark, folder, settings)), "model", "step").drop(CASE)


def ranking_table(fits: DataFrame) -> DataFrame:
    """One row per series and competing model: RMSE, rank (1 = champion) and fit status."""
    ranked = fits.select(CASE, "uID", F.explode(with_ranks(F.col("fits"))).alias("f"))
    return ranked.select(
        CASE,
        F.col("uID").cast("int").alias("uID"),
        F.col("f.model").alias("ModelName"),
        F.col("f.rmse").alias("RMSE"),
        F.col("f.model_rnk").alias("model_rnk"),
        F.col("f.status").alias("fit_status"),
    )


def holdout_rmse(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """Holdout RMSE of every stand-in forecaster per gated series."""
    return ranking_table(standin_table(panel_for(spark, folder, settings))).select("uID", "ModelName", "RMSE")


def model_ranking(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """Stand-in forecasters ranked per series by rounded holdout RMSE, ties by name."""
    return ranking_table(standin_table(panel_for(spark, folder, settings))).select("uID", "ModelName", "RMSE", "model_rnk")


def champion_counts(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """Number of series each stand-in wins, largest first."""
    ranking = ranking_table(standin_table(panel_for(spark, folder, settings)))
    return (
        ranking.filter(F.col("model_rnk") == 1)
        .groupBy(F.col("ModelName").alias("modelname"))
        .agg(F.count(F.lit(1)).alias("rec_cnt"))
        .orderBy(F.desc("rec_cnt"), "modelname")
    )


def forecast_units(series_fits: DataFrame, extra: list[F.Column] | None = None) -> DataFrame:
    """Published rows of the champion where a series has a finite score, of the trailing mean otherwise.

    ``series_fits`` holds every series row of the panel with its ``fits``
    (NULL for series below the gate), so the choice is row-local.
    ``ModelName`` is the champion's, NULL for the trailing mean; ``extra``
    columns of the series rows are kept.
    """
    best = F.col("_best")
    rates = F.when(best.isNotNull(), best["fc"]).otherwise(_trailing_mean_steps())
    # A generated column: a filter on ModelName reads it, where a projected one would be computed again, with
    # the series below it, for every place that names it.
    chosen = series_fits.select("*", F.explode(F.array(champion(F.col("fits")))).alias("_best"))
    return publish_rows(chosen, rates, [best["model"].alias("ModelName"), *(extra or [])])


def champion_forecast(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """Published units of each series' winning stand-in over the horizon."""
    rows = forecast_rows(panel_for(spark, folder, settings), fitted=False)
    return rows.filter(F.col("ModelName").isNotNull()).select(*PUBLISHED_COLS[:12], "ModelName", *PUBLISHED_COLS[12:])


def fallback_forecast(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """Trailing-mean rows for series with filled history but no champion."""
    rows = forecast_rows(panel_for(spark, folder, settings), fitted=False)
    return rows.filter(F.col("ModelName").isNull()).select(*PUBLISHED_COLS)


def forecast_rows(p: Panel, fitted: bool) -> DataFrame:
    """Champion plus fallback rows for every case of the panel, ``ModelName`` kept."""
    return forecast_units(fitted_table(p) if fitted else standin_table(p))


def renewal_forecast_standins(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """The whole budget-case forecast with stand-in forecasters: champions plus fallback."""
    return forecast_rows(panel_for(spark, folder, settings), fitted=False).select(*PUBLISHED_COLS)


def forecast_fit_status(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """Per gated series and fitted forecaster: holdout RMSE, rank and 'ok' or the failure reason."""
    return ranking_table(fitted_table(panel_for(spark, folder, settings))).drop(CASE)


def renewal_forecast(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """The budget-case forecast with ARIMA, additive and Theta forecasters competing per series."""
    return forecast_rows(panel_for(spark, folder, settings), fitted=True).select(*PUBLISHED_COLS)


def single_model_fits(p: Panel, model: str) -> DataFrame:
    """One fitted forecaster's holdout RMSE and forecast points per gated series; a failed fit has only its NULL RMSE."""
    return long_fits(fitted_table(p, [model]), "model", "t").select("uID", "kind", "t", "value")


def forecast_arima(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """Automatic ARIMA per gated series: holdout RMSE and horizon forecast."""
    return single_model_fits(panel_for(spark, folder, settings), "ARIMA")


def forecast_additive(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """Additive trend plus yearly seasonality per gated series: holdout RMSE and horizon forecast."""
    return single_model_fits(panel_for(spark, folder, settings), "Prophet")


def forecast_theta(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """Optimised Theta per gated series: holdout RMSE and horizon forecast."""
    return single_model_fits(panel_for(spark, folder, settings), "Theta")


# -- reports on the panel ------------------------------------------------
def renewal_rate_outliers(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """History months whose rate is undefined or outside [0, 1], with the first issue found."""
    h = panel_for(spark, folder, settings).history
    issue = (
        F.when(F.col("tot_expiration_units") <= 0, "no_expirations")
        .when(F.col("renewal_rate").isNull(), "rate_null")
        .when(F.col("renewal_rate") > 1, "rate_above_1")
        .when(F.col("renewal_rate") < 0, "rate_below_0")
    )
    return h.select(
        "uID", MONTH, "tot_expiration_units", "tot_renewal_units", "renewal_rate", issue.alias("issue")
    ).filter(F.col("issue").isNotNull())


def series_profile(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """One history profile row per dense series: lengths, span, gaps, anomalies, gate result."""
    a = panel_for(spark, folder, settings).arrays
    total = F.aggregate("ys", F.lit(0.0), lambda acc, x: acc + x)
    return a.select(
        F.col("uID").cast("int").alias("uID"),
        "first_month",
        "last_month",
        F.col("observed_months").cast("bigint").alias("observed_months"),
        F.col("n").alias("filled_months"),
        (F.col("n") - F.col("observed_months")).cast("bigint").alias("gap_months"),
        F.col("zero_expiry_months").cast("bigint").alias("zero_expiry_months"),
        F.col("rate_above_1_months").cast("bigint").alias("rate_above_1_months"),
        (total / F.col("n")).alias("mean_rate"),
        (F.col("n") >= F.col("min_length")).alias("gated"),
    )


def stage_counts(p: Panel, published: DataFrame) -> DataFrame:
    """Rows and series at each forecast stage of a panel with one case.

    Everything up to the modelled series is summed from the rows that hold a
    series each, which know their feed lines and months; only the published
    rows are counted themselves.
    """

    def stages(df: DataFrame, **counts) -> DataFrame:
        """One row per stage from a single aggregation of ``df``; each stage has its (rows, series)."""
        sums = df.agg(*[F.coalesce(c.cast("bigint"), F.lit(0)).alias(f"{name}_{i}") for name, pair in counts.items() for i, c in enumerate(pair)])
        rows = [F.struct(F.lit(name).alias("stage"), F.col(f"{name}_0").alias("rows"), F.col(f"{name}_1").alias("series")) for name in counts]
        return sums.select(F.inline(F.array(*rows)))

    each = F.count(F.lit(1))
    lines = F.aggregate(F.col("months").getField("lines"), F.lit(0).cast("bigint"), lambda total, n: total + n)
    axis = p.bounds.agg(F.coalesce(F.sum(F.col("act_max_t") + F.col("horizon")), F.lit(0)).cast("bigint").alias("rows"))
    return (
        stages(p.series, eligible=(F.sum(lines), each), monthly=(F.sum(F.size("months")), each), series=(each, each))
        .unionByName(axis.select(F.lit("axis").alias("stage"), "rows", F.lit(None).cast("bigint").alias("series")))
        .unionByName(
            stages(
                p.arrays,
                history=(F.sum("observed_months"), each),
                dense=(F.sum("n"), each),
                modelled=(F.sum(F.when(_gated(), F.col("n"))), F.count_if(_gated())),
            )
        )
        .unionByName(stages(published, published=(each, F.count_distinct("uID"))))
    )


def stage_audit(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """Row and series counts at each forecast stage, making lost series visible."""
    p = panel_for(spark, folder, settings or RunSettings())
    return stage_counts(p, forecast_rows(p, fitted=False))


def lost_series_report(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """Series keys that get no forecast, with the first reason that explains it."""
    p = panel_for(spark, folder, settings)
    # Every series with history gets a rate for each forecast month, so it is published if a month has expirations.
    known = p.arrays.select(CASE, "uID", (F.size("upcoming") > 0).alias("_published"))
    lost = p.series.join(known, [CASE, "uID"], "left").filter(~F.coalesce("_published", F.lit(False)))
    reason = (
        F.when(any_null(KEY_COLS), "null_key")
        .when(F.col("hist_cnt").isNull(), "no_history")
        .when(F.col("_published").isNull(), "off_month_history")
        .otherwise("no_expiries")
    )
    return lost.select(*KEY_COLS, F.col("uID").cast("int").alias("uID"), reason.alias("reason"))


def lost_series_rows(p: Panel) -> DataFrame:
    """Published rows of the series without a filled history, at the recent rate of the most similar series.

    ``rate_level`` is the narrowest level with recent expirations: the series
    itself, its line, category or group, or all series.
    """
    recent = F.filter("observed", lambda m: (m["t"] > F.col("act_max_t") - F.col("lookback")) & m["tot_renewal_units"].isNotNull())

    def total(name: str) -> F.Column:
        return F.aggregate(F.transform(recent, lambda m: F.coalesce(m[name], F.lit(0))), F.lit(0).cast("bigint"), lambda sum_, x: sum_ + x)

    rows = p.placed.withColumn("series", F.struct(total("tot_expiration_units").alias("expired"), total("tot_renewal_units").alias("renewed")))
    levels = {"line": KEY_COLS[:3], "category": KEY_COLS[:2], "group": KEY_COLS[:1], "all": []}
    lost = rows.filter((any_null(KEY_COLS) | (F.size("observed") == 0)) & (F.size("upcoming") > 0))
    for level, keys in levels.items():
        own = [CASE, *keys]
        totals = rows.groupBy(*own).agg(F.struct(F.sum("series.expired").alias("expired"), F.sum("series.renewed").alias("renewed")).alias(level))
        totals = totals.select(*(F.col(key).alias(f"_{key}") for key in own), level)
        same = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in own]
        lost = lost.join(totals, same, "left").drop(*(f"_{key}" for key in own))
    found = [F.when(F.col(level)["expired"] > 0, F.struct(F.lit(level).alias("level"), (F.col(level)["renewed"] / F.col(level)["expired"]).alias("rate"))) for level in ("series", *levels)]
    lost = lost.withColumn("_source", F.coalesce(*found))
    return publish_rows(lost, F.array_repeat(F.col("_source.rate"), F.col("horizon")), [F.col("_source.level").alias("rate_level")])


def forecast_lost_series(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """Units of series with expirations ahead but no usable history, so that a budget covers every expiration."""
    return lost_series_rows(panel_for(spark, folder, settings)).select(*PUBLISHED_COLS[:12], "rate_level", *PUBLISHED_COLS[12:])


def accuracy_by_model(ranking: DataFrame, p: Panel) -> DataFrame:
    """Per model and P&L group: series scored, wins, failed fits and the RMSE distribution."""
    groups = p.series.select(CASE, F.col("uID").cast("int").alias("uID"), "PnL_Group")
    rows = ranking.join(groups, [CASE, "uID"])
    return rows.groupBy("ModelName", "PnL_Group").agg(
        F.count(F.lit(1)).alias("series"),
        F.sum(F.when(F.col("model_rnk") == 1, 1).otherwise(0)).cast("bigint").alias("wins"),
        F.sum(F.when(F.col("RMSE").isNull(), 1).otherwise(0)).cast("bigint").alias("failed_fits"),
        F.avg("RMSE").alias("mean_rmse"),
        F.percentile_approx("RMSE", 0.5, 10000).alias("median_rmse"),
        F.max("RMSE").alias("max_rmse"),
    )


def forecast_accuracy_by_model(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """Holdout accuracy of the fitted forecasters per P&L group: where each model wins and fails."""
    p = panel_for(spark, folder, settings)
    return accuracy_by_model(ranking_table(fitted_table(p)), p)
