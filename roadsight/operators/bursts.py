"""Bursts of incidents: runs at one site in which each incident soon follows the one before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAST_INCIDENTS = 3
MOST_MINUTES_APART = 15


def _joined(runs: DataFrame, within: list[str], apart: Column) -> DataFrame:
    """Join runs ``started_at, ended_at, incident_count`` that follow each other closely, per group of ``within``."""
    ordered = Window.partitionBy(*within).orderBy("started_at")
    first = F.coalesce(F.col("started_at") > F.lag("ended_at").over(ordered) + apart, F.lit(True))
    numbered = runs.withColumn("first", first.cast("int")).withColumn("run", F.sum("first").over(ordered))
    return numbered.groupBy(*within, "run").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("incident_count").alias("incident_count")).drop("run")


def find_bursts(moments: DataFrame, least: int = LEAST_INCIDENTS, minutes: int = MOST_MINUTES_APART) -> DataFrame:
    """``location_id, started_at, ended_at, incident_count`` of every maximal run of at least ``least`` incidents.

    ``moments`` has one row per ``location_id`` and ``occurred_at``, with the
    number ``n`` of incidents. Runs are found day by day, so that a busy site is
    spread over many tasks. Only runs that reach within ``minutes`` (less than a
    day) of midnight, at most two a day, are then joined across days.
    """
    apart = F.make_dt_interval(mins=F.lit(minutes))
    single = moments.select("location_id", F.to_date("occurred_at").alias("date"), F.col("occurred_at").alias("started_at"),
                            F.col("occurred_at").alias("ended_at"), F.col("n").alias("incident_count"))
    midnight = F.col("date").cast("timestamp_ntz")
    at_edge = (F.col("started_at") <= midnight + apart) | (F.col("ended_at") >= midnight + F.make_dt_interval(days=F.lit(1)) - apart)
    daily = _joined(single, ["location_id", "date"], apart).withColumn("at_edge", at_edge)
    across = _joined(daily.where("at_edge").drop("date", "at_edge"), ["location_id"], apart)
    return daily.where("NOT at_edge").drop("date", "at_edge").unionByName(across).where(F.col("incident_count") >= least)
