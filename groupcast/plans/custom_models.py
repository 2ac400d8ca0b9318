"""Micro-models with the caller's own training and scoring code.

Training code gets a data partition's rows in batches and returns its model as
bytes, or none.  Scoring code gets a model and a batch of rows of the same
partition, and returns any number of rows.  Rows to score stay where they are,
so a very large partition is scored by many tasks.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groupcast.operators import micromodels as mm
from groupcast.operators.boosting import MODEL_FEATURES
from groupcast.operators.grouped import map_groups
from groupcast.plans.patients import LABEL, PARTITION, diagnoses, features, save_models, train_rows
from groupcast.session import scratch_path, ship_package

Train = Callable[[Iterator[pd.DataFrame]], bytes | None]
Score = Callable[[bytes, pd.DataFrame], pd.DataFrame]


def train_custom(rows: DataFrame, train: Train, version: str) -> DataFrame:
    """One registry row per data partition for which the caller's code returns a model."""

    def run(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = []

        def counted():
            for batch in batches:
                counts.append(len(batch))
                yield batch

        rest = counted()
        model = train(rest)
        for _ in rest:  # rows that the caller's code did not ask for count too
            pass
        if model is not None:
            meta = json.dumps({"num_rows": sum(counts), "hyper_parameters": {}})
            yield pd.DataFrame([(key[0], version, sum(counts), meta, model)], columns=[field.name for field in mm.REGISTRY_SCHEMA])

    return map_groups(rows, run, mm.REGISTRY_SCHEMA, [PARTITION])


def score_custom(rows: DataFrame, registry: DataFrame, score: Score, returns: T.StructType, pack_bytes: int = mm.PACK_BYTES) -> DataFrame:
    """The result rows of the caller's scoring code; rows of a partition without a model give none.

    Models are broadcast in packs of up to ``pack_bytes``, usually one; each pack reads only its own partitions' rows.
    """
    spark = rows.sparkSession
    ship_package(spark)
    found = []
    for pack in mm.model_packs(registry, pack_bytes):
        models = registry.where(F.col(PARTITION).isin(pack)).select(PARTITION, "model_artefact").collect()
        known = spark.sparkContext.broadcast({row[PARTITION]: bytes(row["model_artefact"]) for row in models})

        def run(batches: Iterator[pd.DataFrame], known=known) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for partition, own in batch.groupby(PARTITION):
                    yield score(known.value[partition], own)

        found.append(rows.where(F.col(PARTITION).isin(pack)).mapInPandas(run, returns))
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], returns)


# -- patients who resemble diabetics ---------------------------------------------------
def _finite(batch: pd.DataFrame) -> np.ndarray:
    """The model features; NULL and infinite values are NaN."""
    values = batch[MODEL_FEATURES].to_numpy(dtype=float, na_value=np.nan)
    return np.where(np.isfinite(values), values, np.nan)


def class_means(batches: Iterator[pd.DataFrame]) -> bytes | None:
    """Each feature's range, and its mean per class in that range; none if a class has no rows."""
    rows, size = np.zeros(2), len(MODEL_FEATURES)
    sums, counts = np.zeros((2, size)), np.zeros((2, size))
    low, high = np.full(size, np.inf), np.full(size, -np.inf)
    for batch in batches:
        values, labels = _finite(batch), batch[LABEL].to_numpy()
        low, high = np.fmin(low, np.fmin.reduce(values, axis=0)), np.fmax(high, np.fmax.reduce(values, axis=0))
        for label in (0, 1):
            own = values[labels == label]
            rows[label] += len(own)
            sums[label] += np.nansum(own, axis=0)
            counts[label] += np.isfinite(own).sum(axis=0)
    if not rows.all():
        return None
    span = np.where(high > low, high - low, 1.0)
    means = (np.divide(sums, counts, out=np.full_like(sums, np.nan), where=counts > 0) - low) / span
    return json.dumps({"low": low.tolist(), "span": span.tolist(), "means": means.tolist()}).encode()


def nearer_to_diabetics(model: bytes, batch: pd.DataFrame) -> pd.DataFrame:
    """The rows that are nearer to the mean of class 1 than to that of class 0, with both distances."""
    known = {name: np.array(values) for name, values in json.loads(model).items()}
    scaled = (_finite(batch) - known["low"]) / known["span"]
    distances = [np.sqrt(np.nansum((scaled - mean) ** 2, axis=1)) for mean in known["means"]]
    found = pd.DataFrame({PARTITION: batch[PARTITION], "PatientId": batch["PatientId"], "distance_0": distances[0], "distance_1": distances[1]})
    return found[found["distance_1"] < found["distance_0"]]


RESEMBLANCE = T.StructType(
    [T.StructField(PARTITION, T.StringType()), T.StructField("PatientId", T.LongType()), T.StructField("distance_0", T.DoubleType()), T.StructField("distance_1", T.DoubleType())]
)


def undiagnosed(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows of patients without a diagnosis of 0 or 1."""
    known = diagnoses(spark, folder).where(F.col(LABEL).isin(0, 1)).select("PatientId")
    return features(spark, folder).join(known, "PatientId", "left_anti")


def custom_micro_models(
    spark: SparkSession,
    folder: str,
    train: Train = class_means,
    score: Score = nearer_to_diabetics,
    returns: T.StructType = RESEMBLANCE,
    registry: str | None = None,
    version: str = "custom-v1",
    partitions: int = 2,
) -> DataFrame:
    """Train the caller's own model per data partition and apply it to undiagnosed patients.

    By default it lists those who resemble diagnosed diabetics more than healthy patients.
    """
    rows = train_rows(spark, folder, partitions).where(F.col(LABEL).isin(0, 1))
    models = save_models(train_custom(rows, train, version), registry or scratch_path(spark, "custom-registry"), version, mm.REGISTRY_SCHEMA)
    return score_custom(mm.assign_partition(mm.feature_step(undiagnosed(spark, folder)), partitions), models, score, returns)
