"""Per-partition classifiers: preparation, training, registry, scoring, metrics.

A *data partition* is a group of rows that gets its own model; rows are
assigned by ``PatientId`` modulo a partition count.  Training runs one
grouped pandas function per partition; the registry stores one row per
(partition, version) with the artefact as bytes.  Scoring attaches to each
row the model of its own partition only, exactly once: models are broadcast
in packs of bounded size, and rows are scored in Arrow batches where they
are.  Metrics are native aggregates.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groupcast.functions.columns import partition_of
from groupcast.operators import boosting
from groupcast.operators.boosting import MODEL_FEATURES, BoostParams
from groupcast.operators.grouped import map_groups
from groupcast.session import ship_package

LABEL = "HasDiabetes"
PARTITION = "partition_id"
FEATURE_COLS = ["PatientId", "NumTimesPrg", "PlGlcConc", "BloodP", "SkinThick", "TwoHourSerIns", "BMI", "DiPedFunc", "Age"]

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField(PARTITION, T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("num_rows", T.LongType()),
        T.StructField("partition_metadata", T.StringType()),
        T.StructField("model_artefact", T.BinaryType()),
    ]
)

#: Labelled rows that a partition's model is fitted on at most, about.
FIT_ROWS = 1_000_000
#: Models that are broadcast together.
PACK_BYTES = 64 * 1024 * 1024


# -- preparation ----------------------------------------------------------
def training_set(features: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Features joined to diagnoses on PatientId; repeated rows multiply, NULL labels stay."""
    return features.join(diagnoses, "PatientId").select(*FEATURE_COLS, LABEL)


def feature_step(df: DataFrame) -> DataFrame:
    """The row-level feature step every job applies: Age plus 10."""
    return df.withColumn("Age", F.col("Age") + 10)


def assign_partition(df: DataFrame, partitions: int = 2) -> DataFrame:
    return df.withColumn(PARTITION, partition_of(F.col("PatientId"), partitions))


def is_holdout(modulus: int = 5) -> Column:
    return F.col("PatientId") % modulus == 0


def labelled_split(train_set: DataFrame, holdout: bool, partitions: int = 2) -> DataFrame:
    """Labelled rows of one split, with the feature step and partition applied."""
    rows = train_set.filter(F.col(LABEL).isNotNull())
    rows = rows.filter(is_holdout() if holdout else ~is_holdout())
    return assign_partition(feature_step(rows), partitions)


# -- scaling ranges -------------------------------------------------------
def ranges_wide(train_rows: DataFrame, partition_col: str = PARTITION, where: Column | None = None) -> DataFrame:
    """One row per partition: min_<f> and max_<f> of each model feature, as doubles.

    With ``where``, only rows meeting it count (a conditional aggregate, so
    the rows are read exactly as for other uses and Spark can share the scan);
    a partition without such rows gets NULL ranges.
    """
    aggs = []
    for f in MODEL_FEATURES:
        x = F.col(f).cast("double") if where is None else F.when(where, F.col(f).cast("double"))
        aggs += [F.min(x).alias(f"min_{f}"), F.max(x).alias(f"max_{f}")]
    return train_rows.groupBy(partition_col).agg(*aggs)


def ranges_long(wide: DataFrame, partition_col: str = PARTITION) -> DataFrame:
    """Unpivot ``ranges_wide`` to one row per (partition, feature) in model order."""
    entries = F.array(
        *[
            F.struct(F.lit(f).alias("feature"), F.lit(i + 1).alias("feature_no"), F.col(f"min_{f}").alias("min_value"), F.col(f"max_{f}").alias("max_value"))
            for i, f in enumerate(MODEL_FEATURES)
        ]
    )
    return wide.select(partition_col, F.explode(entries).alias("r")).select(partition_col, "r.*")


def scale_features(rows: DataFrame, wide: DataFrame, partition_col: str = PARTITION) -> DataFrame:
    """Each model feature as (x - min) / (max - min), or x - min when max = min; NULL stays NULL."""
    # One row per partition: the partition count bounds its size.
    joined = rows.join(F.broadcast(wide), partition_col, "left")
    scaled = []
    for f in MODEL_FEATURES:
        lo, hi = F.col(f"min_{f}"), F.col(f"max_{f}")
        span = F.when(hi > lo, hi - lo).otherwise(F.lit(1.0))
        scaled.append(((F.col(f).cast("double") - lo) / span).alias(f))
    return joined.select("PatientId", partition_col, LABEL, *scaled)


# -- training -------------------------------------------------------------
def metadata_json(num_rows: Column, inner_name: str, inner: Column) -> Column:
    """``{"num_rows": n, "<inner_name>": {...}}`` as JSON text; NULL fields written as null."""
    return F.to_json(F.struct(num_rows.alias("num_rows"), inner.alias(inner_name)), {"ignoreNullFields": "false"})


def partition_sizes(train_rows: DataFrame, partition_col: str = PARTITION) -> DataFrame:
    """One row per partition: its training rows and each model feature's range, NULL and NaN left out."""
    ranges = []
    for f in MODEL_FEATURES:
        x = F.col(f).cast("double")
        x = F.when(~F.isnan(x), x)
        ranges += [F.min(x).alias(f"min_{f}"), F.max(x).alias(f"max_{f}")]
    return train_rows.groupBy(partition_col).agg(F.count(F.lit(1)).alias("partition_rows"), *ranges)


def train_models(
    train_rows: DataFrame, version: str, params: BoostParams = BoostParams(), partition_col: str = PARTITION, fit_rows: int = FIT_ROWS
) -> DataFrame:
    """One boosted-tree classifier per partition, as registry rows.

    ``train_rows`` carry the partition column, the eight model features
    (raw; each model scales with its own partition's ranges) and the label.
    A model is fitted inside one task, on all rows of its partition or on about
    ``fit_rows`` of them, chosen by a hash of the row before the shuffle.  The
    ranges and ``num_rows`` always come from all rows.
    """
    ship_package(train_rows.sparkSession)
    hyper = {"eta": params.eta, "max_depth": params.max_depth}

    def fit_partition(_, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Only the columns that the fit needs are kept of each batch.
        ids, values = [], []
        for pdf in batches:
            first = pdf.iloc[0]
            ids.append(pdf["PatientId"].to_numpy())
            values.append(pdf[[*MODEL_FEATURES, LABEL]].to_numpy(dtype=float))
        ids, values = np.concatenate(ids), np.concatenate(values)
        # A fixed row order, missing values first, makes the fitted model independent of shuffle order.
        order = np.lexsort([*(np.where(np.isnan(x), -np.inf, x) for x in values.T[::-1]), ids])
        values = values[order]
        lo, hi = (np.array([first[f"{end}_{f}"] for f in MODEL_FEATURES], dtype=float) for end in ("min", "max"))
        model = boosting.fit(values[:, :-1], values[:, -1], lo, hi, params)
        n = int(first["partition_rows"])
        meta = json.dumps({"num_rows": n, "hyper_parameters": hyper})
        yield pd.DataFrame(
            {
                PARTITION: [str(first[partition_col])],
                "model_version": [version],
                "num_rows": [n],
                "partition_metadata": [meta],
                "model_artefact": [model.to_bytes()],
            }
        )

    rows = train_rows.select(F.col(partition_col).cast("string").alias(partition_col), "PatientId", *[F.col(f).cast("double") for f in MODEL_FEATURES], F.col(LABEL).cast("double"))
    # One row per partition: the partition count bounds the broadcast.
    rows = rows.join(F.broadcast(partition_sizes(rows, partition_col)), partition_col)
    draw = F.pmod(F.xxhash64("PatientId", *MODEL_FEATURES, LABEL), F.lit(1 << 30)) / (1 << 30)
    return map_groups(rows.where(draw * F.col("partition_rows") < fit_rows), fit_partition, REGISTRY_SCHEMA, [partition_col])


# -- scoring --------------------------------------------------------------
def model_packs(registry: DataFrame, most: int) -> list[list[str]]:
    """Partitions grouped so that the models of a group take ``most`` bytes together, or are one model."""
    packs: list[list[str]] = []
    filled = most
    for partition, size in registry.select(PARTITION, F.length("model_artefact")).orderBy(PARTITION).collect():
        if filled + size > most:
            packs.append([])
            filled = 0
        packs[-1].append(partition)
        filled += size
    return packs


# Decoded models of this worker, by broadcast and partition.
_DECODED: dict = {}


def _predict_udf(bc):
    pack = uuid.uuid4().hex

    @F.pandas_udf(T.IntegerType())
    def predict(
        pid: pd.Series, f1: pd.Series, f2: pd.Series, f3: pd.Series, f4: pd.Series,
        f5: pd.Series, f6: pd.Series, f7: pd.Series, f8: pd.Series,
    ) -> pd.Series:
        models = bc.value
        X = np.column_stack([s.to_numpy(dtype=float, na_value=np.nan) for s in (f1, f2, f3, f4, f5, f6, f7, f8)])
        out = pd.Series(pd.array([None] * len(pid), dtype="Int32"))
        codes, keys = pd.factorize(pid.astype(object).to_numpy())
        for code, key in enumerate(keys):
            if key not in models:
                continue
            cache_key = (pack, key)
            if cache_key not in _DECODED:
                if len(_DECODED) >= 256:
                    _DECODED.clear()
                _DECODED[cache_key] = boosting.Ensemble.from_bytes(models[key])
            rows = np.flatnonzero(codes == code)
            out.iloc[rows] = _DECODED[cache_key].predict(X[rows])
        return out

    return predict


def score_rows(rows: DataFrame, registry: DataFrame, partition_col: str = PARTITION, pack_bytes: int = PACK_BYTES) -> DataFrame:
    """Add ``prediction``: the hard 0/1 class from the row's own partition model, NULL without one.

    Models are broadcast in packs of up to ``pack_bytes``, usually one.
    """
    spark = rows.sparkSession
    ship_package(spark)
    feats = [F.col(f).cast("double") for f in MODEL_FEATURES]
    predictions = []
    for pack in model_packs(registry, pack_bytes):
        models = registry.where(F.col(PARTITION).isin(pack)).select(PARTITION, "model_artefact").collect()
        bc = spark.sparkContext.broadcast({r[PARTITION]: bytes(r["model_artefact"]) for r in models})
        predictions.append(_predict_udf(bc)(F.col(partition_col).cast("string"), *feats))
    return rows.withColumn("prediction", F.coalesce(*predictions) if predictions else F.lit(None).cast("int"))


# -- metrics ----------------------------------------------------------------
def partition_metrics(scored: DataFrame, label: str = LABEL, prediction: str = "prediction", partition_col: str = PARTITION) -> DataFrame:
    """Per partition: rows, MAE, MSE and R2 of the predictions, as doubles.

    R2 is 1 - MSE / population variance of the labels; with constant labels
    it is 1 when there is no error, else 0; NULL below two rows.
    """
    err = F.col(label).cast("double") - F.col(prediction).cast("double")
    agg = scored.groupBy(partition_col).agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.var_pop(F.col(label).cast("double")).alias("_var"),
    )
    r2 = (
        F.when(F.col("num_rows") < 2, F.lit(None).cast("double"))
        .when(F.col("_var") == 0, F.when(F.col("mse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - F.col("mse") / F.col("_var"))
    )
    return agg.select(partition_col, F.col("num_rows").cast("bigint").alias("num_rows"), "mae", "mse", r2.alias("r2"))


def global_metrics(metrics: DataFrame) -> DataFrame:
    """Overall metrics: plain means over partitions and means weighted by rows."""
    w = F.col("num_rows")
    return metrics.agg(
        F.count(F.lit(1)).cast("bigint").alias("partitions"),
        F.sum(w).cast("bigint").alias("rows"),
        F.avg("mae").alias("mae_mean"),
        F.avg("mse").alias("mse_mean"),
        F.avg("r2").alias("r2_mean"),
        (F.sum(F.col("mae") * w) / F.sum(w)).alias("mae_weighted"),
        (F.sum(F.col("mse") * w) / F.sum(w)).alias("mse_weighted"),
    )


def two_decimal_text(x: Column) -> Column:
    """Two-decimal text of a double's exact binary value, ties to even; NULL stays NULL."""
    return F.when(x.isNotNull() & ~F.isnan(x), F.regexp_replace(F.format_number(x, 2), ",", ""))


def evaluation_report(metrics: DataFrame, partition_col: str = PARTITION) -> DataFrame:
    """Per partition: ``{"num_rows": n, "metrics": {"MAE": s, "MSE": s, "R2": s}}`` as JSON text."""
    inner = F.struct(
        two_decimal_text(F.col("mae")).alias("MAE"),
        two_decimal_text(F.col("mse")).alias("MSE"),
        two_decimal_text(F.col("r2")).alias("R2"),
    )
    return metrics.select(partition_col, "num_rows", metadata_json(F.col("num_rows"), "metrics", inner).alias("partition_metadata"))
