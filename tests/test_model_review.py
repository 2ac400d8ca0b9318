"""Reviews of stored models, and forecasts of series without history next to the others."""

from __future__ import annotations

from pyspark.sql import functions as F

from groupcast.operators import micromodels as mm
from groupcast.operators.boosting import BoostParams
from groupcast.plans import backtest, model_review, patients, renewal
from groupcast.session import scratch_path
from tests.conftest import data_dir

FAST = BoostParams(rounds=5)


def test_a_version_is_promoted_only_where_it_is_better(spark):
    """Version v2 learned from turned labels, so it is worse; v1 has no model for partition 1."""
    folder, registry = data_dir("sf0.001"), scratch_path(spark, "registry")
    rows = patients.train_rows(spark, folder)
    for version, table in (("v1", rows.where("partition_id = '0'")), ("v2", rows.withColumn("HasDiabetes", 1 - F.col("HasDiabetes")))):
        patients.save_models(mm.train_models(table, version, FAST), registry, version, mm.REGISTRY_SCHEMA)
    before = sorted(map(tuple, patients.load_models(spark, registry, "v2").collect()))
    found = {row["partition_id"]: row for row in model_review.promote_model_version(spark, folder, registry).collect()}
    assert found["0"]["chosen_version"] == "v1" and found["1"]["chosen_version"] == "v2"
    assert found["1"]["current_errors"] == found["1"]["num_rows"] and found["1"]["broken_rows"] == 0
    for row in found.values():
        assert row["current_errors"] - row["candidate_errors"] == row["mended_rows"] - row["broken_rows"]
    in_use = {row["partition_id"]: row["model_artefact"] for row in patients.load_models(spark, registry, "in-use").collect()}
    for partition, row in found.items():
        chosen = patients.load_models(spark, registry, row["chosen_version"]).where(F.col("partition_id") == partition).first()
        assert in_use[partition] == chosen["model_artefact"]
    assert sorted(map(tuple, patients.load_models(spark, registry, "v2").collect())) == before


def test_importance_of_a_feature_that_no_model_uses(spark):
    """The label is made equal to a test on glucose, so that only glucose matters."""
    folder = data_dir("sf0.001")
    label = (F.coalesce("PlGlcConc", F.lit(0)) > 120).cast("int")
    rows = patients.train_rows(spark, folder).withColumn("HasDiabetes", label)
    held = patients.holdout_rows(spark, folder).withColumn("HasDiabetes", label)
    means = rows.groupBy("partition_id").agg(*(F.avg(name).alias(f"mean_{name}") for name in mm.MODEL_FEATURES))
    found = model_review.blanked_errors(held, mm.train_models(rows, "v", FAST), means).collect()
    assert len(found) == 16
    for row in found:
        rise = row["blanked_error_rate"] - row["error_rate"]
        assert rise > 0.2 if row["feature"] == "PlGlcConc" else rise == 0


def test_every_expiration_is_forecast_once(spark):
    folder = data_dir("odd")
    ahead = renewal.prepare_monthly(spark, folder).join(renewal.month_axis(spark, folder).where("t > act_max_t"), "Renewal_Month")
    parts = [table.agg(F.sum("expiries")).first()[0] for table in (renewal.forecast_lost_series(spark, folder), renewal.renewal_forecast_standins(spark, folder))]
    assert sum(parts) == ahead.agg(F.sum("tot_expiration_units")).first()[0]


def test_ranges_come_from_past_ratios(spark):
    folder = data_dir("sf0.001")
    found = backtest.forecast_ranges(spark, folder, models=["Theta"]).collect()
    assert found and all(row["low_units"] <= row["high_units"] for row in found if row["cutoffs"] and row["forecast_units"] >= 0)
    none = backtest.forecast_ranges(spark, folder, cutoffs=(), models=["Theta"]).collect()
    assert len(none) == len(found) and all(row["cutoffs"] == 0 and row["low_units"] is None for row in none)
