"""Reviewing stored micro-models on held-out patients: what they rely on, and whether a new version is better."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groupcast.operators import micromodels as mm
from groupcast.operators.boosting import MODEL_FEATURES, BoostParams
from groupcast.plans.patients import LABEL, PARTITION, holdout_rows, load_models, save_models, train_micro_models, train_rows
from groupcast.session import scratch_path


def stored_version(spark: SparkSession, folder: str, registry: str, version: str, params: BoostParams, partitions: int) -> DataFrame:
    """A version's models; it is trained first if the registry does not hold it yet."""
    models = load_models(spark, registry, version)
    return train_micro_models(spark, folder, registry, version, params, partitions) if models.isEmpty() else models


def blanked_errors(rows: DataFrame, models: DataFrame, means: DataFrame) -> DataFrame:
    """Per data partition and model feature: the share of wrong predictions as it is and with the feature set to its mean."""
    # One row per partition: the partition count bounds the broadcast.
    joined = rows.join(F.broadcast(means), PARTITION, "left")

    def variant(blanked: str | None):
        values = (F.col(f"mean_{name}" if name == blanked else name).cast("double").alias(name) for name in MODEL_FEATURES)
        return F.struct(F.lit(blanked).cast("string").alias("blanked"), *values)

    tried = joined.select(PARTITION, LABEL, F.inline(F.array(*map(variant, [None, *MODEL_FEATURES]))))
    scored = mm.score_rows(tried, models).where("prediction is not null")
    wrong, plain = F.col("prediction") != F.col(LABEL), F.col("blanked").isNull()
    each = [F.struct(F.lit(name).alias("feature"), F.count_if(wrong & (F.col("blanked") == name)).alias("errors")) for name in MODEL_FEATURES]
    sums = scored.groupBy(PARTITION).agg(F.count_if(plain).alias("num_rows"), F.count_if(wrong & plain).alias("plain"), F.array(*each).alias("each"))
    rates = sums.select(PARTITION, "num_rows", (F.col("plain") / F.col("num_rows")).alias("error_rate"), F.inline("each"))
    return rates.select(PARTITION, "feature", "num_rows", "error_rate", (F.col("errors") / F.col("num_rows")).alias("blanked_error_rate"))


def feature_importance(
    spark: SparkSession, folder: str, registry: str | None = None, version: str = "v1", params: BoostParams = BoostParams(), partitions: int = 2
) -> DataFrame:
    """Which measurements each partition's stored classifier relies on: the rise of its holdout error without them."""
    models = stored_version(spark, folder, registry or scratch_path(spark, "model-registry"), version, params, partitions)
    finite = {name: F.col(name).cast("double") for name in MODEL_FEATURES}
    means = [F.avg(F.when(~F.isnan(x) & (F.abs(x) != float("inf")), x)).alias(f"mean_{name}") for name, x in finite.items()]
    errors = blanked_errors(holdout_rows(spark, folder, partitions), models, train_rows(spark, folder, partitions).groupBy(PARTITION).agg(*means))
    return errors.withColumn("importance", F.col("blanked_error_rate") - F.col("error_rate"))


def compare_versions(rows: DataFrame, current: DataFrame, candidate: DataFrame, names: tuple[str, str]) -> DataFrame:
    """Per data partition: errors of two versions on the same labelled rows, and the better one's name; the current one wins a tie.

    A version without a model for the partition has every row wrong.
    """

    def wrong(models: DataFrame, table: DataFrame, name: str) -> DataFrame:
        scored = mm.score_rows(table, models)
        return scored.withColumn(name, F.coalesce(F.col("prediction") != F.col(LABEL), F.lit(True))).drop("prediction")

    both = wrong(candidate, wrong(current, rows, "old"), "new")
    counts = both.groupBy(PARTITION).agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.count_if("old").alias("current_errors"),
        F.count_if("new").alias("candidate_errors"),
        F.count_if(F.col("old") & ~F.col("new")).alias("mended_rows"),
        F.count_if(~F.col("old") & F.col("new")).alias("broken_rows"),
    )
    return counts.withColumn("chosen_version", F.when(F.col("candidate_errors") < F.col("current_errors"), names[1]).otherwise(names[0]))


def promote_model_version(
    spark: SparkSession,
    folder: str,
    registry: str | None = None,
    current: str = "v1",
    candidate: str = "v2",
    candidate_params: BoostParams = BoostParams(eta=0.1, max_depth=3),
    in_use: str = "in-use",
    partitions: int = 2,
) -> DataFrame:
    """Compare two versions on held-out patients and store each partition's better model as version ``in_use``."""
    registry = registry or scratch_path(spark, "model-registry")
    old = stored_version(spark, folder, registry, current, BoostParams(), partitions)
    new = stored_version(spark, folder, registry, candidate, candidate_params, partitions)
    path = scratch_path(spark, "version-comparison")
    compare_versions(holdout_rows(spark, folder, partitions), old, new, (current, candidate)).write.parquet(path)
    compared = spark.read.parquet(path)
    chosen = compared.select(PARTITION, F.col("chosen_version").alias("model_version"))
    save_models(old.unionByName(new).join(chosen, [PARTITION, "model_version"], "left_semi"), registry, in_use, mm.REGISTRY_SCHEMA)
    return compared
