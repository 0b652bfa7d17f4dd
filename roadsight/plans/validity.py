"""Jobs on how long served forecasts stayed up to date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadsight.operators.validity import counts_within
from roadsight.sources.tables import read_offence_reports, read_table

REPORTS_DURING_FORECASTS_SQL = """
WITH f AS (
    SELECT forecast_id, location_id, issued_at AS valid_from,
           least((target_date + 1)::TIMESTAMP, lead(issued_at) OVER (PARTITION BY target_date, location_id ORDER BY issued_at, forecast_id)) AS valid_to
    FROM issued_forecasts
), r AS (SELECT DISTINCT report_id, revision, received_at, location_id FROM offence_reports)
SELECT forecast_id, f.location_id, valid_from, valid_to,
       count(DISTINCT r.report_id) FILTER (WHERE revision <= 0) AS new_reports,
       count(DISTINCT (r.report_id, revision)) FILTER (WHERE revision > 0) AS corrections
FROM f LEFT JOIN r ON received_at > valid_from AND received_at <= valid_to AND (f.location_id IS NULL OR f.location_id = r.location_id)
GROUP BY ALL
"""

NETWORK = "network"


def _place(location: Column) -> Column:
    return F.coalesce(location.cast("string"), F.lit(NETWORK))


def reports_during_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many reports and corrections arrived while each served forecast was in force.

    A forecast holds until the end of its day, or until the next one for the
    same day and place is issued. Those of the network count all reports.
    """
    forecasts = read_table(spark, tables_dir, "issued_forecasts")
    following = F.lead("issued_at").over(Window.partitionBy("target_date", "location_id").orderBy("issued_at", "forecast_id"))
    periods = forecasts.select("forecast_id", "location_id", _place(F.col("location_id")).alias("place"), F.col("issued_at").alias("valid_from"),
                               F.least(F.date_add("target_date", 1).cast("timestamp_ntz"), following).alias("valid_to"))
    versions = read_offence_reports(spark, tables_dir).select("report_id", "revision", "received_at", "location_id").dropDuplicates(["report_id", "revision"])
    corrected = (F.col("revision") > 0).cast("int")
    places = F.when(F.col("location_id").isNull(), F.array(F.lit(NETWORK))).otherwise(F.array(F.lit(NETWORK), _place(F.col("location_id"))))
    events = versions.select(F.explode(places).alias("place"), F.col("received_at").alias("moment"), (1 - corrected).alias("new_reports"), corrected.alias("corrections"))
    return counts_within(events, periods, ["new_reports", "corrections"]).drop("place")
