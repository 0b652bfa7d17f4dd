"""Declared schemas of the input tables and their readers.

Every reader declares its schema instead of inferring it, so a file whose types
drift fails loudly instead of silently changing a column's meaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OFFENCE_REPORTS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("revision", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("batch_name", T.StringType()),
    T.StructField("date_raw", T.StringType()),
    T.StructField("time_raw", T.DoubleType()),
    T.StructField("offence_code", T.StringType()),
    T.StructField("location_id", T.IntegerType()),
    T.StructField("vehicle_type", T.IntegerType()),
    T.StructField("officer_id", T.StringType()),
    T.StructField("notes", T.StringType()),
])

FORECAST_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("location_id", T.IntegerType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
])

HOTSPOT_QUERIES = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("asked_at", T.TimestampNTZType()),
    T.StructField("vehicle_type", T.StringType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("hour", T.StringType()),
    T.StructField("is_weekend", T.StringType()),
])

TIME_SCENARIOS = T.StructType([
    T.StructField("scenario_id", T.LongType()),
    T.StructField("asked_at", T.TimestampNTZType()),
    T.StructField("scenario_date", T.StringType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("is_weekend", T.IntegerType()),
])

ISSUED_FORECASTS = T.StructType([
    T.StructField("forecast_id", T.LongType()),
    T.StructField("issued_at", T.TimestampNTZType()),
    T.StructField("target_date", T.DateType()),
    T.StructField("location_id", T.IntegerType()),
    T.StructField("predicted_count", T.DoubleType()),
    T.StructField("model_version", T.StringType()),
])

CLEAN_INCIDENTS = T.StructType([
    T.StructField("incident_id", T.LongType()),
    T.StructField("occurred_at", T.TimestampNTZType()),
    T.StructField("offence_code", T.StringType()),
    T.StructField("location_id", T.IntegerType()),
    T.StructField("vehicle_type", T.IntegerType()),
    T.StructField("officer_id", T.StringType()),
])

SCHEMAS = {
    "offence_reports": OFFENCE_REPORTS,
    "forecast_requests": FORECAST_REQUESTS,
    "hotspot_queries": HOTSPOT_QUERIES,
    "time_scenarios": TIME_SCENARIOS,
    "issued_forecasts": ISSUED_FORECASTS,
}


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim every header and turn each inner space into an underscore."""
    return df.toDF(*[name.strip().replace(" ", "_") for name in df.columns])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return normalize_columns(df)


def read_offence_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "offence_reports")
