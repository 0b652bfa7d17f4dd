"""Site jobs: risk ranking (the flagship), threshold, top sites, bands, labels, vote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadsight.operators import risk as ops
from roadsight.operators.common import cut_lineage
from roadsight.plans.ingest import CLEAN_INCIDENTS_SQL, CLEAN_SELECT_SQL, COUNT_COLUMNS, load_clean
from roadsight.session import shared_dir
from roadsight.sources.files import read_csv, write_csv

RISK_SCHEMA = T.StructType([
    T.StructField("location_id", T.IntegerType()),
    T.StructField("is_hotspot", T.IntegerType()),
    T.StructField("incident_count", T.LongType()),
    T.StructField("weekend_ratio", T.DoubleType()),
    T.StructField("weekend_count", T.LongType()),
    T.StructField("avg_day", T.DoubleType()),
    T.StructField("day_std", T.DoubleType()),
    T.StructField("incidents_per_day", T.DoubleType()),
    T.StructField("risk_score", T.DoubleType()),
    T.StructField("normalized_risk", T.DoubleType()),
])

CLEAN_CTE_SQL = CLEAN_INCIDENTS_SQL + ", clean AS (" + CLEAN_SELECT_SQL + ")\n"

# Per-location risk in SQL, the definition the Spark job must match.
LOCATION_RISK_SQL = CLEAN_CTE_SQL + """
, prof AS (
    SELECT location_id,
           count(offence_code) AS incident_count,
           count(*) FILTER (WHERE isodow(occurred_at) >= 6) AS weekend_count,
           count(*) AS r,
           avg(isodow(occurred_at) - 1) AS avg_day,
           stddev_samp(isodow(occurred_at) - 1) AS day_std
    FROM clean WHERE location_id IS NOT NULL GROUP BY location_id
), scored AS (
    SELECT *, weekend_count / r AS weekend_ratio,
           incident_count / (SELECT count(DISTINCT occurred_at::DATE) FROM clean) AS incidents_per_day,
           0.6 * incident_count + 0.2 * weekend_count + 0.2 * (7 - avg_day) * incident_count AS risk_score
    FROM prof
), stats AS (
    SELECT quantile_cont(incident_count, 0.8) AS thr, min(risk_score) AS lo, max(risk_score) AS hi FROM scored
), risk AS (
    SELECT location_id,
           CASE WHEN incident_count >= round(thr, 9) THEN 1 ELSE 0 END AS is_hotspot,
           incident_count, weekend_ratio, weekend_count, avg_day, day_std, incidents_per_day, risk_score,
           CASE WHEN hi > lo THEN (risk_score - lo) / (hi - lo) END AS normalized_risk
    FROM scored, stats
)
"""

LOCATION_RISK_RANKING_SQL = LOCATION_RISK_SQL + "SELECT * FROM risk"

SITE_RISK_HISTORY_SQL = CLEAN_CTE_SQL + """
, months AS (
    SELECT unnest(generate_series(date_trunc('month', min(occurred_at)), date_trunc('month', max(occurred_at)), INTERVAL 1 MONTH))::DATE AS month FROM clean
), prof AS (
    SELECT month, location_id, count(offence_code) AS n, 0.6 * n + 0.2 * count(*) FILTER (WHERE isodow(occurred_at) >= 6)
           + 0.2 * (7 - avg(isodow(occurred_at) - 1)) * n AS score
    FROM months JOIN clean ON occurred_at < month + INTERVAL 1 MONTH WHERE location_id IS NOT NULL GROUP BY ALL
), marked AS (
    SELECT *, min(score) OVER m AS lo, max(score) OVER m AS hi,
           CASE WHEN n >= round(quantile_cont(n, 0.8) OVER m, 9) THEN 1 ELSE 0 END AS is_hotspot
    FROM prof WINDOW m AS (PARTITION BY month)
), changed AS (SELECT *, lag(is_hotspot, 1, 0) OVER (PARTITION BY location_id ORDER BY month) AS before FROM marked)
SELECT month, location_id, CAST(row_number() OVER (PARTITION BY month ORDER BY round(score, 6) DESC, location_id) AS INTEGER) AS risk_rank,
       n AS incident_count, CASE WHEN hi > lo THEN (score - lo) / (hi - lo) END AS normalized_risk, is_hotspot,
       CASE WHEN is_hotspot > before THEN 'entered' WHEN is_hotspot < before THEN 'left' END AS change
FROM changed
"""

HOTSPOT_THRESHOLD_SQL = CLEAN_CTE_SQL + """
, c AS (SELECT location_id, count(offence_code) AS n FROM clean
        WHERE location_id IS NOT NULL GROUP BY location_id),
t AS (SELECT quantile_cont(n, 0.8) AS thr FROM c)
SELECT thr AS threshold, (SELECT count(*) FROM c) AS n_locations,
       (SELECT count(*) FROM c WHERE n >= round(thr, 9)) AS n_hotspots
FROM t
"""

TOP_RISK_LOCATIONS_SQL = LOCATION_RISK_SQL + """
SELECT CAST(row_number() OVER (ORDER BY normalized_risk DESC NULLS LAST, risk_score DESC, location_id) AS INTEGER) AS rank,
       location_id, incident_count, weekend_ratio, avg_day, normalized_risk
FROM risk ORDER BY rank LIMIT 10
"""

LOCATION_RISK_BANDS_SQL = LOCATION_RISK_SQL + """
SELECT location_id, normalized_risk,
       CASE WHEN normalized_risk IS NULL THEN NULL WHEN normalized_risk < 0.4 THEN 'Low'
            WHEN normalized_risk < 0.7 THEN 'Medium' ELSE 'High' END AS band
FROM risk
"""

HOTSPOT_LABELS_SQL = LOCATION_RISK_SQL + """
SELECT c.incident_id, c.location_id, coalesce(r.is_hotspot, 0) AS is_hotspot
FROM clean c LEFT JOIN risk r ON c.location_id = r.location_id
"""

HOTSPOT_FEATURE_TABLE_SQL = LOCATION_RISK_SQL + """
SELECT c.incident_id, c.vehicle_type, year(occurred_at) AS year, month(occurred_at) AS month,
       isodow(occurred_at) - 1 AS day_of_week, hour(occurred_at) AS hour,
       CASE WHEN isodow(occurred_at) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       coalesce(r.is_hotspot, 0) AS is_hotspot
FROM clean c LEFT JOIN risk r ON c.location_id = r.location_id
"""

LOCATION_PATTERN_VOTE_SQL = LOCATION_RISK_SQL + """
, top5 AS (
    SELECT * FROM risk ORDER BY normalized_risk DESC NULLS LAST, risk_score DESC, location_id LIMIT 5
), veh AS (
    SELECT vehicle_type, count(*) AS n FROM clean
    WHERE vehicle_type IS NOT NULL AND location_id IN (SELECT location_id FROM top5)
    GROUP BY vehicle_type ORDER BY n DESC, vehicle_type LIMIT 1
), tally AS (
    SELECT CAST(count(*) FILTER (WHERE weekend_ratio > 2.0 / 7.0) AS INTEGER) AS w,
           CAST(count(*) AS INTEGER) AS l FROM top5
)
SELECT w > l - w AS weekend_risky,
       CAST(coalesce((SELECT vehicle_type FROM veh), 2) AS INTEGER) AS vehicle_type,
       w AS n_weekend_leaning, l AS n_locations
FROM tally
"""


def risk_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The location risk table computed from the raw reports (no file round trip)."""
    return ops.location_risk(load_clean(spark, tables_dir, COUNT_COLUMNS))


def location_risk_ranking(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Flagship job: rank sites by risk, store the table as CSV and reload it.

    The CSV is ordered by normalised risk (descending) then location: the
    global sort range-partitions the rows, so part files are in order and no
    single task writes the whole table.  A null deviation is an empty field.
    The reloaded, typed table is returned.
    """
    path = f"{out_dir or shared_dir(spark, 'location_risk')}/location_risk_scores"
    risk = risk_table(spark, tables_dir)
    write_csv(risk, path, order_by=[F.col("normalized_risk").desc_nulls_last(), F.col("location_id")])
    return read_csv(spark, path, RISK_SCHEMA)


def hotspot_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.hotspot_threshold(load_clean(spark, tables_dir, COUNT_COLUMNS))


def top_risk_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_risk_locations(risk_table(spark, tables_dir))


def location_risk_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.risk_bands(risk_table(spark, tables_dir))


def hotspot_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = load_clean(spark, tables_dir, ["incident_id", *COUNT_COLUMNS, "vehicle_type"])
    return ops.hotspot_labels(clean, ops.location_risk(clean)).select(
        "incident_id", "location_id", "is_hotspot")


def location_pattern_vote(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = load_clean(spark, tables_dir, [*COUNT_COLUMNS, "vehicle_type"])
    return ops.location_pattern_vote(clean, ops.top_risk_locations(ops.location_risk(clean)))


def site_risk_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every site's risk month by month, and when it became a hotspot or stopped being one."""
    return ops.risk_history(cut_lineage(ops.site_days(load_clean(spark, tables_dir, COUNT_COLUMNS))))
