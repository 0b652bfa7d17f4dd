"""Profiling jobs over the raw reports and the clean incident table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadsight.operators import profile as ops
from roadsight.operators import series
from roadsight.operators.ingest import flagged_latest, clean_from_flagged
from roadsight.plans.ingest import COUNT_COLUMNS, load_clean
from roadsight.plans.sites import CLEAN_CTE_SQL
from roadsight.session import shared_dir
from roadsight.sources.files import read_json, write_json, write_parquet
from roadsight.sources.tables import OFFENCE_REPORTS, read_offence_reports

SUMMARY_SCHEMA = "section string, key string, n bigint"

RAW_NUMERIC = ["report_id", "revision", "time_raw", "location_id", "vehicle_type"]
RAW_TEXT = ["batch_name", "date_raw", "offence_code", "officer_id", "notes"]
CATEGORICAL = ops.CATEGORICAL_COLUMNS

COLUMN_INFO_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, {i + 1} AS position, '{f.dataType.simpleString()}' AS data_type, "
    f"count(*) FILTER (WHERE {f.name} IS NOT NULL"
    + (f" AND NOT isnan({f.name})" if f.dataType.simpleString() == "double" else "")
    + ") AS non_null, count(*) AS rows FROM offence_reports"
    for i, f in enumerate(OFFENCE_REPORTS.fields))

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, count(*) FILTER (WHERE {f.name} IS NULL"
    + (f" OR isnan({f.name})" if f.dataType.simpleString() == "double" else "")
    + ") AS n_null FROM offence_reports"
    for f in OFFENCE_REPORTS.fields)

DESCRIBE_COLUMNS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
     f"min({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
     f"quantile_cont({c}, 0.75) AS p75, max({c})::DOUBLE AS max, NULL::BIGINT AS distinct, "
     f"NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM offence_reports" for c in RAW_NUMERIC]
    + [f"SELECT '{c}', (SELECT count({c}) FROM offence_reports), NULL, NULL, NULL, NULL, NULL, NULL, NULL, "
       f"(SELECT count(DISTINCT {c}) FROM offence_reports), "
       f"(SELECT {c} FROM offence_reports WHERE {c} IS NOT NULL GROUP BY {c} "
       f"ORDER BY count(*) DESC, {c} LIMIT 1), "
       f"(SELECT count(*) FROM offence_reports WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC LIMIT 1)"
       for c in RAW_TEXT])

VALUE_COUNTS_SQL = CLEAN_CTE_SQL + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS n FROM clean "
    f"WHERE {c} IS NOT NULL GROUP BY {c}" for c in CATEGORICAL)

DISTINCT_COUNTS_SQL = CLEAN_CTE_SQL + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct FROM clean" for c in CATEGORICAL)

TOP_VALUES_SQL = CLEAN_CTE_SQL + ", vc AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
    + ("CAST(" + c + " AS DOUBLE)" if c in ("location_id", "vehicle_type") else "NULL::DOUBLE")
    + f" AS num, count(*) AS n FROM clean WHERE {c} IS NOT NULL GROUP BY {c}" for c in CATEGORICAL) + """)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, n FROM (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, num NULLS LAST, value) AS rank
    FROM vc) WHERE rank <= 10
"""

ID_HISTOGRAMS_SQL = CLEAN_CTE_SQL + """
, long AS (
    SELECT 'location_id' AS column_name, location_id::DOUBLE AS v FROM clean WHERE location_id IS NOT NULL
    UNION ALL SELECT 'vehicle_type', vehicle_type::DOUBLE FROM clean WHERE vehicle_type IS NOT NULL
), b AS (
    SELECT column_name, min(v) AS lo, max(v) AS hi, greatest(1, CAST(floor(max(v)) AS INTEGER) + 1) AS bins
    FROM long GROUP BY column_name
), b2 AS (SELECT *, (hi - lo) / bins AS w FROM b),
binned AS (
    SELECT l.column_name,
           CASE WHEN hi = lo THEN 0 ELSE least(CAST(floor((v - lo) / w) AS INTEGER), bins - 1) END AS bin,
           count(*) AS n
    FROM long l JOIN b2 USING (column_name) GROUP BY ALL
), spine AS (SELECT column_name, lo, w, unnest(range(bins)) AS bin FROM b2)
SELECT s.column_name, CAST(s.bin AS INTEGER) AS bin, lo + s.bin * w AS bin_start, lo + (s.bin + 1) * w AS bin_end,
       coalesce(n, 0) AS n
FROM spine s LEFT JOIN binned USING (column_name, bin)
"""

EARLIEST_INCIDENTS_SQL = CLEAN_CTE_SQL + """
SELECT CAST(row_number() OVER (ORDER BY occurred_at, incident_id) AS INTEGER) AS rank, *
FROM clean ORDER BY occurred_at, incident_id LIMIT 5
"""

OFFICER_WORKLOAD_SQL = CLEAN_CTE_SQL + """
SELECT officer_id, count(*) AS n, count(DISTINCT location_id) AS n_locations,
       count(DISTINCT occurred_at::DATE) AS active_days, min(occurred_at) AS first_at, max(occurred_at) AS last_at
FROM clean WHERE officer_id IS NOT NULL GROUP BY officer_id
"""

CALENDAR_FEATURES_SQL = CLEAN_CTE_SQL + """
SELECT incident_id, occurred_at, year(occurred_at) AS year, month(occurred_at) AS month, day(occurred_at) AS day,
       isodow(occurred_at) - 1 AS day_of_week, dayofyear(occurred_at) AS day_of_year,
       weekofyear(occurred_at) AS week_of_year, hour(occurred_at) AS hour,
       CASE WHEN isodow(occurred_at) >= 6 THEN 1 ELSE 0 END AS is_weekend, dayname(occurred_at) AS day_name
FROM clean
"""

DAY_PART_COUNTS_SQL = CLEAN_CTE_SQL + """
, h AS (SELECT hour(occurred_at) AS h FROM clean)
SELECT 'right_closed' AS scheme,
       CASE WHEN h BETWEEN 1 AND 6 THEN 'night' WHEN h BETWEEN 7 AND 12 THEN 'morning'
            WHEN h BETWEEN 13 AND 18 THEN 'afternoon' WHEN h BETWEEN 19 AND 23 THEN 'evening' END AS day_part,
       count(*) AS n FROM h GROUP BY 2
UNION ALL
SELECT 'left_closed',
       CASE WHEN h BETWEEN 0 AND 5 THEN 'early morning' WHEN h BETWEEN 6 AND 11 THEN 'morning'
            WHEN h BETWEEN 12 AND 17 THEN 'afternoon' WHEN h BETWEEN 18 AND 23 THEN 'evening' END,
       count(*) FROM h GROUP BY 2
UNION ALL
SELECT 'day_night', CASE WHEN h BETWEEN 6 AND 17 THEN 'Day' ELSE 'Night' END, count(*) FROM h GROUP BY 2
"""

HOUR_DISTRIBUTION_SQL = CLEAN_CTE_SQL + """
SELECT hour(occurred_at) AS hour, count(*) AS n FROM clean GROUP BY 1
"""

WEEKDAY_DISTRIBUTION_SQL = CLEAN_CTE_SQL + """
, d AS (SELECT * FROM (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'),
                              (4, 'Friday'), (5, 'Saturday'), (6, 'Sunday')) t(day_of_week, day_name))
SELECT d.day_of_week, d.day_name, count(c.incident_id) AS n
FROM d LEFT JOIN clean c ON isodow(c.occurred_at) - 1 = d.day_of_week GROUP BY 1, 2
"""

MODAL_VALUES_SQL = CLEAN_CTE_SQL + """
SELECT (SELECT year(occurred_at) FROM clean GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)::INTEGER AS year,
       (SELECT month(occurred_at) FROM clean GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)::INTEGER AS month
"""

NON_NUMERIC_OFFENCE_CODES_SQL = CLEAN_CTE_SQL + r"""
, bad AS (
    SELECT offence_code, count(*) AS n FROM clean
    WHERE offence_code IS NOT NULL
      AND NOT regexp_full_match(offence_code, '[ \t\n\r\f\x0B]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[ \t\n\r\f\x0B]*')
    GROUP BY offence_code
)
SELECT * FROM (SELECT offence_code, n, false AS convertible FROM bad ORDER BY offence_code LIMIT 10)
UNION ALL
SELECT NULL, NULL, true WHERE NOT EXISTS (SELECT 1 FROM bad)
"""

INCIDENT_SUMMARY_STATISTICS_SQL = CLEAN_CTE_SQL + """
, long AS (
    SELECT 'location' AS section, CAST(location_id AS VARCHAR) AS key, location_id::DOUBLE AS num FROM clean
    UNION ALL SELECT 'vehicle_type', CAST(vehicle_type AS VARCHAR), vehicle_type::DOUBLE FROM clean
    UNION ALL SELECT 'offence', offence_code, NULL FROM clean
    UNION ALL SELECT 'hour', CAST(hour(occurred_at) AS VARCHAR), hour(occurred_at)::DOUBLE FROM clean
), c AS (SELECT section, key, num, count(*) AS n FROM long WHERE key IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY section ORDER BY n DESC, num NULLS LAST, key) AS rk FROM c),
d AS (SELECT * FROM (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'),
                            (4, 'Friday'), (5, 'Saturday'), (6, 'Sunday')) t(day_of_week, day_name))
SELECT section, key, n FROM r WHERE section NOT IN ('location', 'offence') OR rk <= 10
UNION ALL
SELECT 'weekday', d.day_name, count(c.incident_id) FROM d LEFT JOIN clean c
    ON isodow(c.occurred_at) - 1 = d.day_of_week GROUP BY d.day_name
"""


def column_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.column_info(read_offence_reports(spark, tables_dir))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.null_counts(read_offence_reports(spark, tables_dir))


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.describe_columns(read_offence_reports(spark, tables_dir), RAW_NUMERIC, RAW_TEXT)


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.value_counts(load_clean(spark, tables_dir), CATEGORICAL)


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.distinct_counts(load_clean(spark, tables_dir), CATEGORICAL)


def top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_values(load_clean(spark, tables_dir), CATEGORICAL)


def id_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.histograms(load_clean(spark, tables_dir), ["location_id", "vehicle_type"])


def earliest_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.earliest(load_clean(spark, tables_dir))


def officer_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.officer_workload(load_clean(spark, tables_dir, ["occurred_at", "location_id", "officer_id"]))


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.calendar_features(load_clean(spark, tables_dir))


def day_part_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.day_part_counts(load_clean(spark, tables_dir, COUNT_COLUMNS))


def hour_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.hour_distribution(load_clean(spark, tables_dir, COUNT_COLUMNS))


def weekday_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.weekday_distribution(load_clean(spark, tables_dir, COUNT_COLUMNS))


def modal_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.modal_values(load_clean(spark, tables_dir, COUNT_COLUMNS))


def non_numeric_offence_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.non_numeric_codes(load_clean(spark, tables_dir, COUNT_COLUMNS))


def incident_summary_statistics(spark: SparkSession, tables_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """The five distributions; also written as a JSON report."""
    summary = ops.summary_statistics(load_clean(spark, tables_dir))
    path = f"{out_dir or shared_dir(spark, 'summary')}/summary_statistics"
    write_json(summary.coalesce(1), path)
    return read_json(spark, path, SUMMARY_SCHEMA)


def profile_raw_reports(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """The ingest job's full profile, written section by section.

    Writes column info, descriptive statistics, null counts, value counts,
    histograms and the daily volume under ``out_dir`` and returns an index of
    the sections: ``(section, rows, path)``.
    """
    out_dir = out_dir or shared_dir(spark, "profile")
    raw = read_offence_reports(spark, tables_dir)
    clean = clean_from_flagged(flagged_latest(raw))
    sections = {
        "column_info": ops.column_info(raw),
        "describe_columns": ops.describe_columns(raw, RAW_NUMERIC, RAW_TEXT),
        "null_counts": ops.null_counts(raw),
        "value_counts": ops.value_counts(clean, CATEGORICAL),
        "id_histograms": ops.histograms(clean, ["location_id", "vehicle_type"]),
        "daily_volume": series.daily_counts(clean),
    }
    index = []
    for name, df in sections.items():
        path = f"{out_dir}/{name}"
        write_parquet(df, path)
        index.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(index, "section string, rows bigint, path string")
