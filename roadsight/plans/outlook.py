"""Outlook jobs: rule-based and site-pattern outlooks over served and fresh forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.operators import forecast as fops
from roadsight.operators import outlook as ops
from roadsight.operators import risk, series
from roadsight.operators.common import cut_lineage, one_row
from roadsight.plans.forecast import forecaster, latest_issued, score_dates
from roadsight.plans.ingest import COUNT_COLUMNS, load_clean
from roadsight.plans.series import PEAK_HOURS_BY_LOCATION_SQL
from roadsight.plans.sites import LOCATION_RISK_BANDS_SQL, LOCATION_RISK_SQL
from roadsight.sources.tables import read_table

RULE_BASED_DAILY_OUTLOOK_SQL = """
WITH f AS (
    SELECT * FROM issued_forecasts WHERE location_id IS NULL
    QUALIFY row_number() OVER (PARTITION BY target_date ORDER BY issued_at DESC, forecast_id DESC) = 1
), b AS (
    SELECT target_date AS date, round(greatest(0, predicted_count), 2) AS predicted_count,
           isodow(target_date) - 1 AS day_of_week, dayname(target_date) AS day_name
    FROM f WHERE predicted_count IS NOT NULL
), r AS (
    SELECT *, CASE WHEN day_of_week IN (1, 4) THEN 'HIGH' WHEN day_of_week IN (5, 6) THEN 'MEDIUM'
                   ELSE 'LOW' END AS day_risk FROM b
)
SELECT date, predicted_count, day_of_week, day_name, day_risk, [8, 12, 17] AS top_hours,
       2 AS recommended_vehicle_type,
       predicted_count / 10 * CASE day_risk WHEN 'HIGH' THEN 1.0 WHEN 'MEDIUM' THEN 0.7 ELSE 0.5 END AS risk_score,
       'fallback' AS data_source
FROM r
"""

PATTERN_DAILY_OUTLOOK_SQL = LOCATION_RISK_SQL + """
, top5 AS (SELECT * FROM risk ORDER BY normalized_risk DESC NULLS LAST, risk_score DESC, location_id LIMIT 5),
vote AS (
    SELECT (count(*) FILTER (WHERE weekend_ratio > 2.0 / 7.0)) > count(*) - (count(*) FILTER (WHERE weekend_ratio > 2.0 / 7.0)) AS wr,
           coalesce((SELECT vehicle_type FROM clean WHERE vehicle_type IS NOT NULL
                     AND location_id IN (SELECT location_id FROM top5)
                     GROUP BY vehicle_type ORDER BY count(*) DESC, vehicle_type LIMIT 1), 2) AS vt
    FROM top5
), hours AS (
    SELECT list(hour ORDER BY n DESC, hour)[1:3] AS peak FROM (
        SELECT h.hour, coalesce(c.n, 0) AS n FROM (SELECT unnest(range(24)) AS hour) h
        LEFT JOIN (SELECT hour(occurred_at) AS hour, count(offence_code) AS n FROM clean GROUP BY 1) c
        ON h.hour = c.hour)
), f AS (
    SELECT * FROM issued_forecasts WHERE location_id IS NULL
    QUALIFY row_number() OVER (PARTITION BY target_date ORDER BY issued_at DESC, forecast_id DESC) = 1
), b AS (
    SELECT target_date AS date, round(greatest(0, predicted_count), 2) AS predicted_count,
           isodow(target_date) - 1 AS day_of_week, dayname(target_date) AS day_name
    FROM f WHERE predicted_count IS NOT NULL
)
SELECT date, predicted_count, day_of_week, day_name,
       CASE WHEN (day_of_week >= 5) = (SELECT wr FROM vote) THEN 'HIGH' ELSE 'MEDIUM' END AS day_risk,
       (SELECT peak FROM hours) AS top_hours,
       CAST((SELECT vt FROM vote) AS INTEGER) AS recommended_vehicle_type,
       predicted_count / 10 * CASE WHEN (day_of_week >= 5) = (SELECT wr FROM vote) THEN 1.0 ELSE 0.7 END AS risk_score,
       'api' AS data_source
FROM b
"""


DASHBOARD_DISPLAY_FEED_SQL = f"""
WITH outlook AS (SELECT * FROM ({PATTERN_DAILY_OUTLOOK_SQL})),
bands AS (SELECT * FROM ({LOCATION_RISK_BANDS_SQL})),
peaks AS (SELECT * FROM ({PEAK_HOURS_BY_LOCATION_SQL})),
sites AS (
    SELECT * FROM ({LOCATION_RISK_SQL}
        SELECT location_id, count(offence_code) AS n, count(*) AS total,
               count(*) FILTER (WHERE isodow(occurred_at) >= 6) AS weekend, sum(isodow(occurred_at) - 1) AS weekdays
        FROM clean WHERE location_id IS NOT NULL GROUP BY location_id)
    JOIN bands USING (location_id) JOIN peaks USING (location_id)
), fields AS (
    SELECT 'outlook' AS section, strftime(date, '%Y-%m-%d') AS item,
           [('title', strftime(date, '%A, %B %d, %Y')), ('predicted_count', format('{{:.2f}}', predicted_count)),
            ('day_risk', day_risk), ('recommended_vehicle_type', CAST(recommended_vehicle_type AS VARCHAR)),
            ('top_hours', array_to_string([h || ':00' for h in top_hours], ', '))] AS f
    FROM outlook
    UNION ALL
    SELECT 'location', CAST(location_id AS VARCHAR),
           [('title', 'Location ' || location_id), ('incident_count', CAST(n AS VARCHAR)),
            ('weekend_ratio', CAST(((weekend * 2000 + total) // (total * 2)) / 10 AS DECIMAL(18, 1)) || '%'),
            ('avg_day', CAST(CAST(((weekdays * 20 + total) // (total * 2)) / 10 AS DECIMAL(18, 1)) AS VARCHAR)),
            ('risk', band || ' Risk'), ('top_hours', array_to_string([h || ':00' for h in peak_hours], ', '))]
    FROM sites
), rows_ AS (SELECT section, item, unnest(f) AS r FROM fields)
SELECT section, item, r[1] AS field, r[2] AS text FROM rows_
"""


def latest_network_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(date, predicted_count): the last served network forecast per day, rounded."""
    issued = read_table(spark, tables_dir, "issued_forecasts").where(F.col("location_id").isNull())
    best = latest_issued(issued).where(F.col("predicted_count").isNotNull())
    return best.select(F.col("target_date").alias("date"),
                       ops.rounded_forecast(F.col("predicted_count")).alias("predicted_count"))


def rule_based_daily_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.rule_outlook(latest_network_forecasts(spark, tables_dir))


# What the site patterns need of an incident.
PATTERN_COLUMNS = [*COUNT_COLUMNS, "vehicle_type"]


def _site_patterns(clean: DataFrame, site_risk: DataFrame):
    vote = risk.location_pattern_vote(clean, risk.top_risk_locations(site_risk))
    peaks = series.top_hours(series.dense_hourly(clean)).where(F.col("location_id").isNull())
    return vote, peaks.select("peak_hours").scalar()


def pattern_daily_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = cut_lineage(load_clean(spark, tables_dir, PATTERN_COLUMNS))
    vote, peak = _site_patterns(clean, risk.location_risk(clean))
    return ops.pattern_outlook(latest_network_forecasts(spark, tables_dir), vote, peak)


def _coming_days(history: DataFrame, days: int) -> Column:
    """The days after the network's stored history, as an array."""
    last = one_row(history.where("location_id IS NULL").agg(F.max("date").alias("last"))).last
    return F.sequence(F.date_add(F.lit(last), 1), F.date_add(F.lit(last), days))


def daily_risk_outlook(spark: SparkSession, tables_dir: str, days: int = 11) -> DataFrame:
    """Forecast the days after the network history and attach the site-pattern outlook."""
    clean = cut_lineage(load_clean(spark, tables_dir, PATTERN_COLUMNS))
    network = cut_lineage(series.dense_daily(series.series_rows(clean, locations=False)))
    dates = network.select("location_id").distinct().withColumn("date", F.explode(_coming_days(network, days)))
    model, stats = forecaster(spark, tables_dir)
    scored = score_dates(model, stats, fops.dated_features(dates, network)).select(
        "date", ops.rounded_forecast(F.col("predicted_count")).alias("predicted_count"))
    vote, peak = _site_patterns(clean, risk.location_risk(clean))
    return ops.pattern_outlook(scored, vote, peak)


def site_patrol_plan(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Where to patrol in the coming days: all sites per day by forecast offences, with hours and vehicles to watch."""
    clean = cut_lineage(load_clean(spark, tables_dir, PATTERN_COLUMNS))
    history = cut_lineage(series.daily_series(clean))
    sites = cut_lineage(ops.site_watch_list(clean, risk.location_risk(clean)))
    dates = sites.select("location_id", F.explode(_coming_days(history, days)).alias("date"))
    model, stats = forecaster(spark, tables_dir)
    scored = score_dates(model, stats, fops.dated_features(dates, history)).select("location_id", "date", "predicted_count")
    return ops.patrol_plan(scored, sites)


def dashboard_display_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outlook and the site risk table as finished texts, one row per field shown."""
    clean = cut_lineage(load_clean(spark, tables_dir, PATTERN_COLUMNS))
    days = cut_lineage(risk.site_days(clean))
    site_risk = cut_lineage(risk.risk_from_days(days))
    vote, peak = _site_patterns(clean, site_risk)
    outlook = ops.pattern_outlook(latest_network_forecasts(spark, tables_dir), vote, peak)
    sites = site_risk.select("location_id", "incident_count", "weekend_count", "normalized_risk").join(
        risk.weekday_sums(days), "location_id").join(series.top_hours(series.dense_hourly(clean)), "location_id", "left")
    return ops.outlook_texts(outlook).unionByName(ops.site_texts(sites))
