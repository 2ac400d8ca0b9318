"""Choosing the boosted trees' settings per data partition by cross-validation."""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groupcast.operators import micromodels as mm
from groupcast.operators.boosting import BoostParams
from groupcast.plans.patients import LABEL, PARTITION, save_models, training_set
from groupcast.session import scratch_path

SETTINGS = [BoostParams(eta=eta, max_depth=depth) for eta, depth in product((0.1, 0.2, 0.3), (3, 6))]


def fold_predictions(rows: DataFrame, settings: list[BoostParams], folds: int) -> DataFrame:
    """Every row once per setting, with the ``prediction`` of a model that did not see its ``fold``.

    All rows of a patient are in one fold.  A fold that nothing can be learned for is left out.
    """
    folded = rows.withColumn("fold", F.pmod("PatientId", F.lit(folds)).cast("int"))
    others = F.array(*(F.lit(fold) for fold in range(folds)))
    # Every row takes part in the models of all folds but its own.
    learning = folded.select("*", F.explode(F.array_except(others, F.array("fold"))).alias("held"))
    models, predicted = [], []
    for number, params in enumerate(settings):
        fit = F.concat_ws("/", PARTITION, F.col("held").cast("string"), F.lit(str(number)))
        models.append(mm.train_models(learning.withColumn("fit", fit), "cross-validation", params, "fit"))
        predicted.append(F.struct(F.lit(number).alias("number"), F.lit(params.eta).alias("eta"), F.lit(params.max_depth).alias("max_depth")))
    stored = scratch_path(rows.sparkSession, "fold-models")
    reduce(DataFrame.unionByName, models).write.parquet(stored)
    registry = rows.sparkSession.read.schema(mm.REGISTRY_SCHEMA).parquet(stored)
    tried = folded.select("*", F.inline(F.array(*predicted)))
    tried = tried.withColumn("fit", F.concat_ws("/", PARTITION, F.col("fold").cast("string"), F.col("number").cast("string")))
    return mm.score_rows(tried, registry, "fit").where("prediction is not null")


def cross_validate(rows: DataFrame, settings: list[BoostParams], folds: int) -> DataFrame:
    """Per data partition and setting: predicted rows, the share of errors among them, and the setting's rank."""
    errors = fold_predictions(rows, settings, folds).groupBy(PARTITION, "eta", "max_depth").agg(
        F.count(F.lit(1)).alias("num_rows"), (F.count_if(F.col("prediction") != F.col(LABEL)) / F.count(F.lit(1))).alias("error_rate")
    )
    place = Window.partitionBy(PARTITION).orderBy("error_rate", "max_depth", "eta")
    return errors.withColumn("setting_rank", F.row_number().over(place))


def train_best(rows: DataFrame, ranked: DataFrame, settings: list[BoostParams], version: str) -> DataFrame:
    """A model of each data partition with its best setting, learned from all its rows, as registry rows."""
    best = ranked.where("setting_rank = 1").select(PARTITION, "eta", "max_depth")
    models = []
    for params in settings:
        chosen = best.where((F.col("eta") == params.eta) & (F.col("max_depth") == params.max_depth)).select(PARTITION)
        # One row per partition: the partition count bounds the broadcast.
        models.append(mm.train_models(rows.join(F.broadcast(chosen), PARTITION, "left_semi"), version, params))
    return reduce(DataFrame.unionByName, models)


def tune_micro_models(
    spark: SparkSession,
    folder: str,
    settings: list[BoostParams] = SETTINGS,
    folds: int = 5,
    registry: str | None = None,
    version: str = "tuned-v1",
    partitions: int = 2,
) -> DataFrame:
    """Rank the settings per data partition, and store models trained with the best ones as ``version``."""
    rows = mm.assign_partition(mm.feature_step(training_set(spark, folder).where(F.col(LABEL).isin(0, 1))), partitions)
    # Learned from and predicted many times, so the join is done once.
    labelled = scratch_path(spark, "labelled-patients")
    rows.write.parquet(labelled)
    rows = spark.read.schema(rows.schema).parquet(labelled)
    ranking = scratch_path(spark, "tuning")
    cross_validate(rows, settings, folds).write.parquet(ranking)
    ranked = spark.read.parquet(ranking)
    save_models(train_best(rows, ranked, settings, version), registry or scratch_path(spark, "tuned-registry"), version, mm.REGISTRY_SCHEMA)
    return ranked
