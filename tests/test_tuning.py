"""Cross-validation and rolling backtests keep what they are tested on out of what they learn from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from groupcast.operators.boosting import BoostParams
from groupcast.plans import backtest, patients, renewal, tuning
from groupcast.session import scratch_path
from groupcast.settings import RunSettings
from tests.conftest import data_dir

SETTINGS = [BoostParams(eta=0.3, max_depth=3, rounds=5), BoostParams(eta=0.1, max_depth=2, rounds=5)]


def test_a_folds_labels_do_not_affect_its_predictions(spark):
    rows = patients.mm.assign_partition(patients.training_set(spark, data_dir("sf0.001")).where("HasDiabetes in (0, 1)"))
    held = F.col("PatientId") % 3 == 0
    turned = rows.withColumn("HasDiabetes", F.when(held, 1 - F.col("HasDiabetes")).otherwise(F.col("HasDiabetes")))

    def predictions(table):
        found = tuning.fold_predictions(table, SETTINGS, 3)
        assert found.count() == len(SETTINGS) * table.count()
        return sorted(map(tuple, found.where(held).select("PatientId", "eta", "prediction").collect()))

    assert predictions(rows) == predictions(turned)
    # Rows of a single fold have nothing to learn from.
    assert tuning.cross_validate(rows.where(held), SETTINGS, 3).count() == 0


def test_best_settings_are_stored(spark):
    registry = scratch_path(spark, "registry")
    ranked = tuning.tune_micro_models(spark, data_dir("sf0.001"), SETTINGS, 3, registry).collect()
    assert sorted((row["partition_id"], row["setting_rank"]) for row in ranked) == [("0", 1), ("0", 2), ("1", 1), ("1", 2)]
    best = {row["partition_id"]: row for row in ranked if row["setting_rank"] == 1}
    stored = spark.read.parquet(registry).withColumn("chosen", F.from_json("partition_metadata", "num_rows long, hyper_parameters struct<eta: double, max_depth: int>")).collect()
    assert {row["partition_id"]: tuple(row["chosen"]["hyper_parameters"]) for row in stored} == {key: (row["eta"], row["max_depth"]) for key, row in best.items()}
    assert all(row["chosen"]["num_rows"] == best[row["partition_id"]]["num_rows"] for row in stored)


def test_each_cutoff_equals_a_run_of_its_own(spark):
    folder, settings = data_dir("sf0.001"), RunSettings()

    def rounded(rows):
        return sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in row) for row in rows)

    together = backtest.rolling_backtest(spark, folder, models=["Theta"]).collect()
    assert {row["cutoff"].isoformat() for row in together} == set(backtest.CUTOFFS)
    alone = backtest.rolling_backtest(spark, folder, backtest.CUTOFFS[1:2], models=["Theta"]).collect()
    assert rounded(alone) == rounded(row for row in together if row["cutoff"] == dt.date(2022, 10, 1))
    # The forecast is that of a normal run, and the feed's units are what it is measured by.
    run = renewal.trailing_mean_forecast(spark, folder, settings.with_(cutoff="2022-10-01"))
    key = [*renewal.KEY_COLS, "Renewal_Month"]
    lines = renewal.records(spark, folder).where("Customer_Type != 'Not Evaluated' and IsPrimaryProduct = 1 and isFreeRevenue = 0 and free_trial_flag = 0")
    units = lines.groupBy(*key).agg(F.sum("renewal_units").alias("units")).where("units is not null")
    kept = run.join(units, key).groupBy("Renewal_Month").agg(F.count("units").alias("n"), F.sum("units").alias("units"), F.sum("Renewal").alias("baseline")).orderBy("Renewal_Month")
    found = sorted(alone, key=lambda row: row["months_ahead"])
    assert [(row["series"], row["actual_units"], round(row["baseline_units"], 9)) for row in found] == [(row["n"], row["units"], round(row["baseline"], 9)) for row in kept.collect()]
    assert backtest.rolling_backtest(spark, folder, ()).count() == 0
