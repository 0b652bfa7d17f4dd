"""Approximate jobs: distinct officers, hotspot threshold, quartiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadsight.operators import approx as ops
from roadsight.plans.ingest import load_clean
from roadsight.sources.tables import read_offence_reports

QUARTILE_COLUMNS = ["time_raw", "location_id", "vehicle_type", "revision"]


def approx_distinct_officers_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.distinct_officers_per_location(load_clean(spark, tables_dir))


def approx_hotspot_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_threshold(load_clean(spark, tables_dir))


def approx_column_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_quartiles(read_offence_reports(spark, tables_dir), QUARTILE_COLUMNS)


def approx_top_offence_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.heavy_hitters(load_clean(spark, tables_dir))
