"""Reading the input tables with their declared schemas.

Every table is read by name from a folder of Parquet files.  Reading checks
the file's columns against the declared schema first: a missing column or a
different type fails the run instead of surfacing later as silently wrong
results.  Only the declared columns are selected, so a scan reads no more
than the jobs use and Catalyst can prune further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_KEY_FIELDS = [
    T.StructField("PnL_Group", T.StringType()),
    T.StructField("PnL_Category", T.StringType()),
    T.StructField("PnL_Line", T.StringType()),
    T.StructField("PnL_Subline", T.StringType()),
    T.StructField("Product_Period", T.StringType()),
    T.StructField("Expirations", T.StringType()),
    T.StructField("NumberOfPeriods", T.IntegerType()),
    T.StructField("Company", T.StringType()),
    T.StructField("Customer_Type", T.StringType()),
    T.StructField("finregion_2016", T.StringType()),
]

SCHEMAS: dict[str, T.StructType] = {
    "renewal_records": T.StructType(
        [T.StructField("record_id", T.LongType())]
        + _KEY_FIELDS
        + [
            T.StructField("Renewal_Month", T.DateType()),
            T.StructField("expiration_units", T.LongType()),
            T.StructField("renewal_units", T.LongType()),
            T.StructField("IsPrimaryProduct", T.IntegerType()),
            T.StructField("isFreeRevenue", T.IntegerType()),
            T.StructField("free_trial_flag", T.IntegerType()),
            T.StructField("loaded_at", T.TimestampNTZType()),
        ]
    ),
    "forecast_runs": T.StructType(
        [
            T.StructField("run_id", T.LongType()),
            T.StructField("budget_case", T.IntegerType()),
            T.StructField("cutoff", T.DateType()),
            T.StructField("horizon", T.IntegerType()),
            T.StructField("valid_months", T.IntegerType()),
            T.StructField("requested_at", T.TimestampNTZType()),
            T.StructField("status", T.StringType()),
        ]
    ),
    "budget_output": T.StructType(
        _KEY_FIELDS
        + [
            T.StructField("Renewal_Month", T.DateType()),
            T.StructField("uID", T.LongType()),
            T.StructField("isPrimaryProduct", T.IntegerType()),
            T.StructField("isFreeRevenue", T.IntegerType()),
            T.StructField("Renewal_rate", T.DoubleType()),
            T.StructField("expiries", T.LongType()),
            T.StructField("Renewal", T.DoubleType()),
            T.StructField("BudgetCase", T.IntegerType()),
            T.StructField("RunDate", T.TimestampNTZType()),
        ]
    ),
    "patient_features": T.StructType(
        [
            T.StructField("PatientId", T.LongType()),
            T.StructField("NumTimesPrg", T.IntegerType()),
            T.StructField("PlGlcConc", T.IntegerType()),
            T.StructField("BloodP", T.IntegerType()),
            T.StructField("SkinThick", T.IntegerType()),
            T.StructField("TwoHourSerIns", T.IntegerType()),
            T.StructField("BMI", T.DoubleType()),
            T.StructField("DiPedFunc", T.DoubleType()),
            T.StructField("Age", T.IntegerType()),
        ]
    ),
    "patient_diagnoses": T.StructType(
        [
            T.StructField("PatientId", T.LongType()),
            T.StructField("HasDiabetes", T.IntegerType()),
        ]
    ),
    "prediction_log": T.StructType(
        [
            T.StructField("job_id", T.StringType()),
            T.StructField("PatientId", T.LongType()),
            T.StructField("HasDiabetes", T.IntegerType()),
            T.StructField("json_report", T.StringType()),
        ]
    ),
    "model_registry": T.StructType(
        [
            T.StructField("partition_id", T.StringType()),
            T.StructField("model_version", T.StringType()),
            T.StructField("num_rows", T.LongType()),
            T.StructField("partition_metadata", T.StringType()),
            T.StructField("model_artefact", T.StringType()),
            T.StructField("written_at", T.TimestampNTZType()),
        ]
    ),
}


class SchemaMismatch(ValueError):
    """A table's stored columns do not match its declared schema."""


def check_schema(df: DataFrame, expected: T.StructType, name: str) -> DataFrame:
    """Fail on a missing column or a different type; return the declared columns."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(f"{field.name} is {actual[field.name].simpleString()}, expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[f.name for f in expected.fields])


def table_path(folder: str, name: str) -> str:
    return folder.rstrip("/") + f"/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; declared tables are schema-checked."""
    df = spark.read.parquet(table_path(folder, name))
    if name in SCHEMAS:
        return check_schema(df, SCHEMAS[name], name)
    return df


def scan_query(spark: SparkSession, sql: str, views: dict[str, DataFrame] | None = None, args: dict | None = None) -> DataFrame:
    """Run a caller-supplied SQL statement that defines a training, evaluation or scoring set.

    ``views`` are registered as temporary views first, so the statement can
    name them; ``args`` are bound as named SQL parameters.
    """
    for view_name, frame in (views or {}).items():
        frame.createOrReplaceTempView(view_name)
    return spark.sql(sql, args=args or None)
