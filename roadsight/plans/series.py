"""Series jobs: daily and weekly counts, bounds, trailing history, decomposition, hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadsight.operators import series as ops
from roadsight.operators.common import cut_lineage
from roadsight.operators.rolling import rolling_statistics as rolling
from roadsight.plans.ingest import COUNT_COLUMNS, load_clean
from roadsight.plans.sites import CLEAN_CTE_SQL
from roadsight.session import shared_dir
from roadsight.sources.files import write_parquet

# Dense daily series in SQL: the network (null location) and every site.
DAILY_SERIES_SQL = CLEAN_CTE_SQL + """
, rows_ AS (
    SELECT NULL::INTEGER AS location_id, occurred_at, offence_code FROM clean
    UNION ALL SELECT location_id, occurred_at, offence_code FROM clean WHERE location_id IS NOT NULL
), counts AS (
    SELECT location_id, occurred_at::DATE AS date, count(offence_code) AS n FROM rows_ GROUP BY ALL
), bounds AS (SELECT location_id, min(date) AS f, max(date) AS l FROM counts GROUP BY ALL),
spine AS (SELECT location_id, unnest(generate_series(f, l, INTERVAL 1 DAY))::DATE AS date FROM bounds),
daily AS (
    SELECT s.location_id, s.date, coalesce(c.n, 0) AS incident_count
    FROM spine s LEFT JOIN counts c ON s.location_id IS NOT DISTINCT FROM c.location_id AND s.date = c.date
)
"""

NETWORK_DAILY_COUNTS_SQL = DAILY_SERIES_SQL + "SELECT date, incident_count FROM daily WHERE location_id IS NULL"

DAILY_COUNTS_BY_LOCATION_SQL = DAILY_SERIES_SQL + "SELECT * FROM daily WHERE location_id IS NOT NULL"

DAILY_COUNTS_WITH_INCIDENTS_SQL = DAILY_COUNTS_BY_LOCATION_SQL + """
 AND (location_id, date) IN (SELECT location_id, occurred_at::DATE FROM clean WHERE location_id IS NOT NULL)
"""

ROLLING_STATISTICS_SQL = DAILY_SERIES_SQL + """
, asked AS (
    SELECT s.location_id, s.date, w AS window_days, s.date - w AS since
    FROM daily s JOIN bounds b ON s.location_id IS NOT DISTINCT FROM b.location_id CROSS JOIN (VALUES (7), (14)) v(w) WHERE s.date - b.f >= w
), c AS (
    SELECT a.location_id, a.date, window_days, avg(incident_count) AS mean_count, stddev_samp(incident_count) AS std_count, median(incident_count) AS median_count,
           min(incident_count) AS min_count, max(incident_count) AS max_count
    FROM asked a JOIN daily d ON a.location_id IS NOT DISTINCT FROM d.location_id AND d.date >= since AND d.date < a.date GROUP BY ALL
), ranked AS (
    SELECT a.location_id, a.date, window_days, CAST(hour(occurred_at) * 60 + minute(occurred_at) AS INTEGER) AS m,
           row_number() OVER (PARTITION BY a.location_id, a.date, window_days ORDER BY hour(occurred_at) * 60 + minute(occurred_at)) AS rank,
           count(*) OVER (PARTITION BY a.location_id, a.date, window_days) AS n
    FROM asked a JOIN rows_ r ON a.location_id IS NOT DISTINCT FROM r.location_id AND occurred_at >= since AND occurred_at < a.date
), q AS (
    SELECT location_id, date, window_days, count(*) AS n, min(m) FILTER (WHERE rank >= 0.25 * n) AS p25,
           min(m) FILTER (WHERE rank >= 0.5 * n) AS p50, min(m) FILTER (WHERE rank >= 0.75 * n) AS p75
    FROM ranked GROUP BY location_id, date, window_days
)
SELECT c.*, coalesce(q.n, 0) AS n_incidents, p25 AS minute_p25, p50 AS minute_p50, p75 AS minute_p75
FROM c LEFT JOIN q ON c.location_id IS NOT DISTINCT FROM q.location_id AND c.date = q.date AND c.window_days = q.window_days
"""

WEEKLY_COUNTS_TOP_LOCATIONS_SQL = CLEAN_CTE_SQL + """
, top5 AS (SELECT location_id FROM clean WHERE location_id IS NOT NULL GROUP BY 1
           ORDER BY count(offence_code) DESC, location_id LIMIT 5)
SELECT location_id, (occurred_at::DATE + CAST(7 - isodow(occurred_at) AS INTEGER))::DATE AS week_end,
       count(offence_code) AS incident_count
FROM clean WHERE location_id IN (SELECT location_id FROM top5) GROUP BY ALL
"""

HISTORY_BOUNDS_SQL = DAILY_SERIES_SQL + """
SELECT location_id, min(date) AS first_date, max(date) AS last_date, count(*) AS n_days,
       count(*) >= 14 AS has_lag_history, (max(date) + 1)::DATE AS horizon_start,
       (max(date) + 7)::DATE AS horizon_end
FROM daily GROUP BY location_id
"""

TRAILING_HISTORY_SQL = DAILY_SERIES_SQL + """
SELECT location_id, date, CAST(days_back AS INTEGER) AS days_back, incident_count FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY date DESC) AS days_back FROM daily
) WHERE days_back <= 14
"""

DECOMPOSITION_SQL = DAILY_SERIES_SQL + """
, sized AS (SELECT *, count(*) OVER (PARTITION BY location_id) AS len FROM daily),
tr AS (
    SELECT location_id, date, incident_count,
           CASE WHEN count(*) OVER w = 7 THEN avg(incident_count) OVER w END AS trend,
           (date - min(date) OVER (PARTITION BY location_id)) % 7 AS phase
    FROM sized WHERE len >= 14
    WINDOW w AS (PARTITION BY location_id ORDER BY date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
), pm AS (SELECT location_id, phase, avg(incident_count - trend) AS m FROM tr GROUP BY ALL),
season AS (SELECT location_id, phase, m - avg(m) OVER (PARTITION BY location_id) AS seasonal FROM pm),
parts AS (
    SELECT t.location_id, t.date, t.incident_count, t.trend, s.seasonal,
           t.incident_count - t.trend - s.seasonal AS residual
    FROM tr t JOIN season s ON t.location_id IS NOT DISTINCT FROM s.location_id AND t.phase = s.phase
)
"""

NETWORK_DECOMPOSITION_SQL = DECOMPOSITION_SQL + """
SELECT date, incident_count, trend, seasonal, residual FROM parts WHERE location_id IS NULL
"""

LOCATION_DECOMPOSITION_SQL = DECOMPOSITION_SQL + "SELECT * FROM parts WHERE location_id IS NOT NULL"

DECOMPOSITION_SUMMARY_SQL = DECOMPOSITION_SQL + """
, d AS (
    SELECT *, trend - lag(trend) OVER (PARTITION BY location_id ORDER BY date) AS step,
           row_number() OVER (PARTITION BY location_id ORDER BY date) AS rn,
           round(seasonal, 9) AS s
    FROM parts
)
SELECT location_id, avg(step) AS trend_slope,
       arg_max(dayname(date), (s, -rn)) FILTER (WHERE rn <= 7) AS peak_day,
       arg_min(dayname(date), (s, rn)) FILTER (WHERE rn <= 7) AS trough_day,
       stddev_samp(residual) AS residual_std
FROM d GROUP BY location_id
"""

HOURLY_SQL = CLEAN_CTE_SQL + """
, rows_ AS (
    SELECT NULL::INTEGER AS location_id, occurred_at, offence_code FROM clean
    UNION ALL SELECT location_id, occurred_at, offence_code FROM clean WHERE location_id IS NOT NULL
), counts AS (SELECT location_id, hour(occurred_at) AS hour, count(offence_code) AS n FROM rows_ GROUP BY ALL),
keys AS (SELECT DISTINCT location_id FROM counts),
hourly AS (
    SELECT k.location_id, CAST(h.hour AS INTEGER) AS hour, coalesce(c.n, 0) AS n
    FROM keys k CROSS JOIN (SELECT unnest(range(24)) AS hour) h
    LEFT JOIN counts c ON k.location_id IS NOT DISTINCT FROM c.location_id AND h.hour = c.hour
)
"""

HOURLY_OFFENCE_COUNTS_SQL = HOURLY_SQL + "SELECT * FROM hourly"

PEAK_HOURS_BY_LOCATION_SQL = HOURLY_SQL + """
SELECT location_id, list(hour ORDER BY n DESC, hour)[1:3] AS peak_hours FROM hourly GROUP BY location_id
"""

UNUSUAL_DAYS_SQL = f"""
WITH parts AS (
    SELECT CAST(NULL AS INTEGER) AS location_id, date, incident_count, trend, seasonal, residual
    FROM ({NETWORK_DECOMPOSITION_SQL})
    UNION ALL SELECT location_id, date, incident_count, trend, seasonal, residual
    FROM ({LOCATION_DECOMPOSITION_SQL})
),
spread AS (SELECT *, stddev_samp(residual) OVER (PARTITION BY location_id) AS std FROM parts),
scored AS (SELECT *, round(residual / std, 9) AS score FROM spread WHERE residual IS NOT NULL AND std >= 0.000000001)
SELECT location_id, date, incident_count, trend + seasonal AS expected, score,
       CASE WHEN score > 0 THEN 'high' ELSE 'low' END AS direction
FROM scored WHERE abs(score) > 3
"""


def network_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.daily_counts(load_clean(spark, tables_dir, COUNT_COLUMNS))


def daily_counts_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.daily_counts_by_location(load_clean(spark, tables_dir, COUNT_COLUMNS))


def daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network (null location) and every site as dense daily series."""
    return ops.daily_series(load_clean(spark, tables_dir, COUNT_COLUMNS))


def weekly_counts_top_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.weekly_counts_top(load_clean(spark, tables_dir, COUNT_COLUMNS))


def history_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.history_bounds(daily_series(spark, tables_dir))


def trailing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.trailing_history(daily_series(spark, tables_dir))


def network_decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = ops.daily_counts(load_clean(spark, tables_dir, COUNT_COLUMNS)).selectExpr(
        "CAST(NULL AS INT) AS location_id", "*")
    return ops.decompose(daily).drop("location_id")


def location_decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.decompose(ops.daily_counts_by_location(load_clean(spark, tables_dir, COUNT_COLUMNS)))


def unusual_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which the network or a site had far more or fewer offences than trend and season explain."""
    return ops.unusual_days(ops.decompose(daily_series(spark, tables_dir)))


def decomposition_summary(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Summary per decomposed series; writes the decomposition and the summary."""
    out_dir = out_dir or shared_dir(spark, "decomposition")
    write_parquet(ops.decompose(daily_series(spark, tables_dir)), f"{out_dir}/decomposition")
    parts = spark.read.parquet(f"{out_dir}/decomposition")
    summary = ops.decomposition_summary(parts)
    write_parquet(summary, f"{out_dir}/summary")
    return spark.read.parquet(f"{out_dir}/summary")


def hourly_offence_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.dense_hourly(load_clean(spark, tables_dir, COUNT_COLUMNS))


def peak_hours_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_hours(ops.dense_hourly(load_clean(spark, tables_dir, COUNT_COLUMNS)))


def rolling_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and times of day in the one and two weeks before each date, for the network and every site."""
    rows = ops.series_rows(cut_lineage(load_clean(spark, tables_dir, COUNT_COLUMNS)))
    return rolling(cut_lineage(ops.dense_daily(rows)), rows)
