"""Per-partition classifier jobs on patient features and diagnoses.

Each job is callable as ``job(spark, folder, ...)`` where ``folder`` holds
the input tables.  Jobs that write (registry, reports, quarantine, labels)
take the target table path as an argument; when none is given they write
under a fresh folder in the session's shared checkpoint location.

Settings follow the micro-model workflow: two data partitions
(``PatientId`` mod 2), holdout rows ``PatientId`` mod 5 = 0, the feature step
Age + 10 in every job, boosted trees with learning rate 0.2 and depth 6.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groupcast.operators import micromodels as mm
from groupcast.operators.boosting import MODEL_FEATURES, BoostParams
from groupcast.operators.distributions import largest_distance
from groupcast.session import scratch_path
from groupcast.sources.sinks import drop_partition, read_partitioned, replace_partition
from groupcast.sources.tables import SCHEMAS, read_table, scan_query

LABEL = mm.LABEL
PARTITION = mm.PARTITION

THRESHOLD_REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField(PARTITION, T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("num_rows", T.LongType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("partition_metadata", T.StringType()),
    ]
)
PREDICTION_SCHEMA = SCHEMAS["prediction_log"]
#: Version of runs started by hand to try something.
SCRATCH_VERSION = "cli"


def features(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "patient_features")


def diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "patient_diagnoses")


# -- preparation ------------------------------------------------------------
def training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Patient features joined to their diagnoses: what classifiers train and evaluate on."""
    return mm.training_set(features(spark, folder), diagnoses(spark, folder))


def assign_partition(spark: SparkSession, folder: str, partitions: int = 2) -> DataFrame:
    """Every training-set row with its data partition, PatientId mod ``partitions`` as text."""
    return mm.assign_partition(training_set(spark, folder), partitions)


def feature_transform(spark: SparkSession, folder: str) -> DataFrame:
    """The training set after the shared feature step (Age + 10)."""
    return mm.feature_step(training_set(spark, folder))


def split_table(combined: DataFrame, labels_path: str) -> DataFrame:
    """Split a combined patient table: write the labels part, return the features part."""
    combined.select("PatientId", LABEL).write.mode("overwrite").parquet(labels_path)
    return combined.select(*mm.FEATURE_COLS)


def split_patient_table(spark: SparkSession, folder: str, labels_path: str | None = None) -> DataFrame:
    """Features part of the combined training set; the labels part is written as its own table."""
    return split_table(training_set(spark, folder), labels_path or scratch_path(spark, "patient-labels"))


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled rows and positive share per data partition and split."""
    rows = mm.assign_partition(training_set(spark, folder).filter(F.col(LABEL).isNotNull()))
    split = F.when(mm.is_holdout(), "holdout").otherwise("train")
    agg = rows.groupBy(PARTITION, split.alias("split")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.when(F.col(LABEL) == 1, 1).otherwise(0)).cast("bigint").alias("positives")
    )
    return agg.withColumn("positive_share", F.col("positives") / F.col("rows"))


def feature_missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition and model feature: rows, NULLs and zeros standing for 'not measured'."""
    rows = mm.assign_partition(features(spark, folder))
    counts = [
        F.struct(
            F.lit(f).alias("feature"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(f).isNull()).alias("nulls"),
            F.count_if(F.col(f) == 0).alias("zeros"),
        )
        for f in MODEL_FEATURES
    ]
    agg = rows.groupBy(PARTITION).agg(F.array(*counts).alias("counts")).select(PARTITION, F.inline("counts"))
    return agg.withColumn("zero_share", F.col("zeros") / F.col("rows"))


def label_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient id in either table: has features, has a usable label, has conflicting labels."""
    f = features(spark, folder).select("PatientId", F.lit(1).alias("_f"), F.lit(None).cast("int").alias(LABEL))
    d = diagnoses(spark, folder).select("PatientId", F.lit(0).alias("_f"), LABEL)
    return (
        f.unionByName(d)
        .groupBy("PatientId")
        .agg(
            (F.max("_f") == 1).alias("has_features"),
            (F.count(LABEL) > 0).alias("has_label"),
            F.coalesce(F.min(LABEL) < F.max(LABEL), F.lit(False)).alias("label_conflict"),
        )
    )


def rejected_labels(feature_rows: DataFrame, label_rows: DataFrame) -> DataFrame:
    """Diagnoses rows a classifier cannot learn from, with the first failing reason."""
    known = feature_rows.select("PatientId").distinct().withColumn("_known", F.lit(True))
    checked = label_rows.join(known, "PatientId", "left")
    reason = (
        F.when(F.col(LABEL).isNull(), "label_missing")
        .when(~F.col(LABEL).isin(0, 1), "label_invalid")
        .when(F.col("_known").isNull(), "no_features")
    )
    return checked.select("PatientId", reason.alias("reason")).filter(F.col("reason").isNotNull())


def validate_patient_data(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Schema-checked read of features and diagnoses; rejected label rows go to quarantine."""
    rejected = rejected_labels(features(spark, folder), diagnoses(spark, folder))
    path = quarantine_path or scratch_path(spark, "label-quarantine")
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dedupe_prediction_log(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct prediction row; rows differing in any column all stay."""
    return read_table(spark, folder, "prediction_log").distinct()


# -- scaling ranges ---------------------------------------------------------
def train_rows(spark: SparkSession, folder: str, partitions: int = 2) -> DataFrame:
    """Labelled training rows (PatientId mod 5 <> 0) with the feature step and their partition."""
    return mm.labelled_split(training_set(spark, folder), holdout=False, partitions=partitions)


def holdout_rows(spark: SparkSession, folder: str, partitions: int = 2) -> DataFrame:
    """Labelled held-out rows (PatientId mod 5 = 0) with the feature step and their partition."""
    return mm.labelled_split(training_set(spark, folder), holdout=True, partitions=partitions)


def minmax_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition and model feature: min and max over the training rows."""
    return mm.ranges_long(mm.ranges_wide(train_rows(spark, folder)))


def scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled rows, training and holdout, scaled with their partition's training ranges."""
    labelled = mm.assign_partition(mm.feature_step(training_set(spark, folder).filter(F.col(LABEL).isNotNull())))
    # Ranges come from the training part of the same rows, so the join is planned once.
    training = F.col(LABEL).isNotNull() & ~mm.is_holdout()
    return mm.scale_features(labelled, mm.ranges_wide(labelled, where=training))


# -- registry -----------------------------------------------------------------
def save_models(models: DataFrame, registry: str, version: str, schema: T.StructType) -> DataFrame:
    """Replace one model version in the registry, keep the others; return that version's rows.

    Fails if a partition appears twice within the version.  The scratch version
    ``cli`` is deleted first, so that a failed run leaves no model of an earlier one.
    """
    if version == SCRATCH_VERSION:
        drop_partition(models.sparkSession, registry, "model_version", version)

    def unique_partitions(staged: DataFrame) -> None:
        if staged.groupBy(PARTITION).count().filter(F.col("count") > 1).limit(1).count():
            raise ValueError(f"model version {version} has more than one model for a partition")

    replace_partition(models, registry, "model_version", version, check=unique_partitions)
    return load_models(models.sparkSession, registry, version, schema)


def load_models(spark: SparkSession, registry: str, version: str, schema: T.StructType = mm.REGISTRY_SCHEMA) -> DataFrame:
    """Registry rows of one model version (the version is the table's partition column)."""
    return read_partitioned(spark, registry, schema).filter(F.col("model_version") == version)


# -- stand-in threshold model ---------------------------------------------------
def threshold_models(rows: DataFrame, version: str) -> DataFrame:
    """Per partition: the training mean of glucose, as a registry row."""
    agg = rows.groupBy(PARTITION).agg(F.count(F.lit(1)).alias("num_rows"), F.avg(F.col("PlGlcConc").cast("double")).alias("threshold"))
    meta = mm.metadata_json(F.col("num_rows"), "hyper_parameters", F.create_map())
    return agg.select(PARTITION, F.lit(version).alias("model_version"), "num_rows", "threshold", meta.alias("partition_metadata"))


def threshold_train(spark: SparkSession, folder: str, registry: str | None = None, version: str = "threshold-v1") -> DataFrame:
    """Train the glucose-threshold stand-in per partition and store it as registry rows."""
    registry = registry or scratch_path(spark, "threshold-registry")
    return save_models(threshold_models(train_rows(spark, folder), version), registry, version, THRESHOLD_REGISTRY_SCHEMA)


def route_to_thresholds(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Attach each row's own partition threshold, exactly once; NULL without a model."""
    # One registry row per partition: the partition count bounds the broadcast.
    return rows.join(F.broadcast(models.select(PARTITION, "threshold")), PARTITION, "left")


def route_rows_to_models(spark: SparkSession, folder: str, registry: str | None = None, version: str = "threshold-v1") -> DataFrame:
    """Every feature row with its partition and its own partition's stand-in threshold."""
    models = threshold_train(spark, folder, registry, version)
    rows = mm.assign_partition(mm.feature_step(features(spark, folder)))
    return route_to_thresholds(rows, models).select("PatientId", PARTITION, "threshold")


def threshold_predictions(routed: DataFrame) -> Column:
    return F.when(F.col("threshold").isNotNull(), F.when(F.col("PlGlcConc") > F.col("threshold"), 1).otherwise(0))


def prediction_records(scored: DataFrame, job_id: str, prediction: str = "prediction") -> DataFrame:
    """Rows of the prediction table: job id, patient, predicted class, empty report."""
    return scored.select(
        F.lit(job_id).alias("job_id"), "PatientId", F.col(prediction).cast("int").alias(LABEL), F.lit("").alias("json_report")
    )


def record_predictions(records: DataFrame, table: str, job_id: str) -> DataFrame:
    """Replace this job's rows in the prediction table (earlier rows of the job go); return them."""
    replace_partition(records, table, "job_id", job_id)
    return read_partitioned(records.sparkSession, table, PREDICTION_SCHEMA).filter(F.col("job_id") == job_id)


def threshold_score(spark: SparkSession, folder: str, prediction_table: str, job_id: str = "threshold-job", registry: str | None = None) -> DataFrame:
    """Score every feature row with its partition's stand-in and record the predictions under ``job_id``."""
    models = threshold_train(spark, folder, registry)
    rows = mm.assign_partition(mm.feature_step(features(spark, folder)))
    routed = route_to_thresholds(rows, models)
    scored = routed.withColumn("prediction", threshold_predictions(routed))
    return record_predictions(prediction_records(scored, job_id), prediction_table, job_id)


def threshold_evaluate(spark: SparkSession, folder: str, registry: str | None = None) -> DataFrame:
    """Per-partition holdout metrics of the stand-in threshold model."""
    models = threshold_train(spark, folder, registry)
    routed = route_to_thresholds(holdout_rows(spark, folder), models).filter(F.col("threshold").isNotNull())
    scored = routed.withColumn("prediction", threshold_predictions(routed))
    return mm.partition_metrics(scored)


def global_model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Plain and row-weighted means of the stand-in's per-partition metrics."""
    return mm.global_metrics(threshold_evaluate(spark, folder))


def partition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-partition evaluation report with two-decimal metric text in JSON."""
    return mm.evaluation_report(threshold_evaluate(spark, folder))


# -- boosted-tree micro-models -----------------------------------------------------
def train_micro_models(
    spark: SparkSession,
    folder: str,
    registry: str | None = None,
    version: str = "v1",
    params: BoostParams = BoostParams(),
    partitions: int = 2,
) -> DataFrame:
    """Train one scaled boosted-tree classifier per partition; store them as version ``version``."""
    registry = registry or scratch_path(spark, "model-registry")
    models = mm.train_models(train_rows(spark, folder, partitions), version, params)
    return save_models(models, registry, version, mm.REGISTRY_SCHEMA)


def evaluate_models(spark: SparkSession, rows: DataFrame, models: DataFrame, report_table: str) -> DataFrame:
    """Score held-out rows with their own partition's model; write the metrics, the JSON report and overall metrics."""
    scored = mm.score_rows(rows, models).filter(F.col("prediction").isNotNull())
    computed = mm.partition_metrics(scored)
    computed.write.mode("overwrite").parquet(report_table + "/metrics")
    metrics = spark.read.schema(computed.schema).parquet(report_table + "/metrics")
    mm.evaluation_report(metrics).write.mode("overwrite").parquet(report_table + "/partitions")
    mm.global_metrics(metrics).write.mode("overwrite").parquet(report_table + "/overall")
    return metrics


def evaluate_micro_models(
    spark: SparkSession, folder: str, registry: str | None = None, version: str = "v1", report_table: str | None = None, partitions: int = 2
) -> DataFrame:
    """Evaluate version ``version`` on held-out rows: per-partition metrics (overall metrics are written too).

    The version is trained first when the registry does not hold it yet.
    """
    registry = registry or scratch_path(spark, "model-registry")
    models = load_models(spark, registry, version)
    if models.limit(1).count() == 0:
        models = train_micro_models(spark, folder, registry, version, partitions=partitions)
    report = report_table or scratch_path(spark, "evaluation")
    return evaluate_models(spark, holdout_rows(spark, folder, partitions), models, report)


def score_features(spark: SparkSession, folder: str, models: DataFrame, job_id: str, partitions: int = 2) -> DataFrame:
    """Prediction rows for every feature row, scored by its own partition's model."""
    rows = mm.assign_partition(mm.feature_step(features(spark, folder)), partitions)
    return prediction_records(mm.score_rows(rows, models), job_id)


def score_micro_models(
    spark: SparkSession,
    folder: str,
    prediction_table: str,
    job_id: str = "job-2027-01",
    registry: str | None = None,
    version: str = "v1",
    partitions: int = 2,
) -> DataFrame:
    """Batch-score every patient with its partition's classifier; replace the job's rows in the prediction table.

    The version is trained first when the registry does not hold it yet.
    """
    registry = registry or scratch_path(spark, "model-registry")
    models = load_models(spark, registry, version)
    if models.limit(1).count() == 0:
        models = train_micro_models(spark, folder, registry, version, partitions=partitions)
    return record_predictions(score_features(spark, folder, models, job_id, partitions), prediction_table, job_id)


def score_shared_model(
    spark: SparkSession, folder: str, job_id: str = "job-2027-shared", version: str = "shared-v1", params: BoostParams = BoostParams(), registry: str | None = None
) -> DataFrame:
    """One classifier trained on all partitions together scores every patient (partition 'all')."""
    registry = registry or scratch_path(spark, "model-registry")
    rows = train_rows(spark, folder).withColumn(PARTITION, F.lit("all"))
    models = save_models(mm.train_models(rows, version, params), registry, version, mm.REGISTRY_SCHEMA)
    scoring = mm.feature_step(features(spark, folder)).withColumn(PARTITION, F.lit("all"))
    return prediction_records(mm.score_rows(scoring, models), job_id)


# -- jobs on a caller-defined dataset ---------------------------------------------
def prepared(dataset: DataFrame, partitions: int = 2, label_required: bool = True) -> DataFrame:
    """The shared feature step and data partition applied to a caller's dataset."""
    rows = dataset.filter(F.col(LABEL).isNotNull()) if label_required else dataset
    return mm.assign_partition(mm.feature_step(rows), partitions)


def train_job(dataset: DataFrame, registry: str, version: str, params: BoostParams = BoostParams(), partitions: int = 2) -> DataFrame:
    """Train one classifier per partition of ``dataset`` (e.g. from ``scan_query``) as version ``version``."""
    models = mm.train_models(prepared(dataset, partitions), version, params)
    return save_models(models, registry, version, mm.REGISTRY_SCHEMA)


def evaluate_job(dataset: DataFrame, registry: str, version: str, report_table: str, partitions: int = 2) -> DataFrame:
    """Per-partition metrics of version ``version`` on ``dataset``; JSON report and overall metrics are written."""
    spark = dataset.sparkSession
    return evaluate_models(spark, prepared(dataset, partitions), load_models(spark, registry, version), report_table)


def score_job(dataset: DataFrame, registry: str, version: str, job_id: str, prediction_table: str, partitions: int = 2) -> DataFrame:
    """Score every row of ``dataset`` with its partition's model; replace the job's rows in the prediction table."""
    spark = dataset.sparkSession
    scored = mm.score_rows(prepared(dataset, partitions, label_required=False), load_models(spark, registry, version))
    return record_predictions(prediction_records(scored, job_id), prediction_table, job_id)


def run_from_sql(
    spark: SparkSession,
    views: dict[str, DataFrame],
    training: str,
    evaluation: str,
    scoring: str,
    registry: str,
    report_table: str,
    prediction_table: str,
    version: str,
    job_id: str,
    params: BoostParams = BoostParams(),
) -> DataFrame:
    """Train, evaluate and score on three datasets that SQL texts define over ``views``; return the job's predictions.

    Replaces only this version in the registry and only this job in the prediction table.
    """
    train_job(scan_query(spark, training, views), registry, version, params)
    evaluate_job(scan_query(spark, evaluation, views), registry, version, report_table)
    return score_job(scan_query(spark, scoring, views), registry, version, job_id, prediction_table)


# -- stored versions and jobs -------------------------------------------------------
def registry_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored model version: partitions, training rows and last write, counting each partition's latest row."""
    latest = read_table(spark, folder, "model_registry").groupBy("model_version", PARTITION).agg(F.max(F.struct("written_at", "num_rows")).alias("last"))
    return latest.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("partitions"), F.sum("last.num_rows").alias("training_rows"), F.max("last.written_at").alias("written_at")
    )


def prediction_job_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per scoring job and data partition: how its predictions compare with the recorded diagnoses.

    A patient with different predictions within a job is a conflict and is not compared.
    """
    labels = diagnoses(spark, folder).where(F.col(LABEL).isin(0, 1)).groupBy("PatientId").agg(F.max(LABEL).alias("label"))
    # A NULL prediction counts as a value of its own.
    answers = read_table(spark, folder, "prediction_log").groupBy("job_id", "PatientId").agg(
        F.max(LABEL).alias("answer"), (F.count_distinct(LABEL) + F.max(F.col(LABEL).isNull().cast("int")) > 1).alias("conflict")
    )
    compared = answers.join(labels, "PatientId", "left").withColumn("label", F.when(~F.col("conflict"), F.col("label")))
    said = F.coalesce(F.col("answer") == 1, F.lit(False))
    counts = mm.assign_partition(compared).groupBy("job_id", PARTITION).agg(
        F.count(F.lit(1)).alias("patients"),
        F.count_if("conflict").alias("conflicts"),
        F.count("label").alias("labelled"),
        F.count_if(said & (F.col("label") == 1)).alias("true_positives"),
        F.count_if(said & (F.col("label") == 0)).alias("false_positives"),
        F.count_if(~said & (F.col("label") == 1)).alias("false_negatives"),
        F.count_if(~said & (F.col("label") == 0)).alias("true_negatives"),
    )
    return counts.withColumn("accuracy", F.try_divide(F.col("true_positives") + F.col("true_negatives"), F.col("labelled")))


def feature_drift(spark: SparkSession, folder: str, partitions: int = 2) -> DataFrame:
    """Per data partition and model feature: how far undiagnosed patients are from the diagnosed ones that models learn from."""
    known = diagnoses(spark, folder).where(F.col(LABEL).isin(0, 1)).select("PatientId").distinct().withColumn("known", F.lit(True))
    rows = mm.assign_partition(features(spark, folder).join(known, "PatientId", "left"), partitions)
    values = F.array(*(F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("value")) for name in MODEL_FEATURES))
    found = largest_distance(rows.select(PARTITION, "known", F.inline(values)), [PARTITION, "feature"], "value", "known")
    names = {"n_first": "known_rows", "n_other": "new_rows", "mean_first": "known_mean", "mean_other": "new_mean", "distance": "drift"}
    return found.withColumnsRenamed(names)
