"""Jobs on how incident columns hang together and how values spread per site."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.functions.calendar import calendar_columns, weekend_flag
from roadsight.operators import associations as ops
from roadsight.operators.common import cut_lineage
from roadsight.operators.series import KEY, dense_daily, series_rows
from roadsight.plans.ingest import COUNT_COLUMNS, load_clean
from roadsight.plans.series import DAILY_SERIES_SQL
from roadsight.plans.sites import CLEAN_CTE_SQL

NUMERIC = ["month", "day", "day_of_week", "hour", "is_weekend"]
CATEGORICAL = ["location_id", "vehicle_type", "offence_code", "officer_id"]

PEARSON_SQL = """
SELECT '{a}' AS column_a, '{b}' AS column_b, 'pearson' AS measure, count(*) AS n,
       CASE WHEN var_pop({a}) > 0 AND var_pop({b}) > 0 THEN corr({a}, {b}) END AS value FROM parts
"""

CORRELATION_RATIO_SQL = """
SELECT '{a}', '{b}', 'correlation_ratio', coalesce(sum(n), 0), sqrt(sum(n * (mean - overall) ** 2) / nullif(sum(squares), 0)) FROM (
    SELECT count(*) AS n, avg({a}) AS mean, any_value(overall) AS overall, sum(({a} - overall) ** 2) AS squares
    FROM (SELECT *, avg({a}) OVER () AS overall FROM parts WHERE {b} IS NOT NULL) GROUP BY {b})
"""

CRAMERS_V_SQL = """
SELECT '{a}', '{b}', 'cramers_v', coalesce(any_value(total), 0), sqrt(greatest(0, sum(n * n / (n_a * n_b)) - 1) / nullif(least(count(DISTINCT {a}), count(DISTINCT {b})) - 1, 0)) FROM (
    SELECT *, sum(n) OVER (PARTITION BY {a}) AS n_a, sum(n) OVER (PARTITION BY {b}) AS n_b, sum(n) OVER () AS total
    FROM (SELECT {a}, {b}, count(*) AS n FROM parts WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY ALL))
"""

COLUMN_ASSOCIATIONS_SQL = CLEAN_CTE_SQL + """
, parts AS (
    SELECT month(occurred_at) AS month, day(occurred_at) AS day, isodow(occurred_at) - 1 AS day_of_week, hour(occurred_at) AS hour,
           CASE WHEN isodow(occurred_at) >= 6 THEN 1 ELSE 0 END AS is_weekend, location_id, vehicle_type, offence_code, officer_id
    FROM clean
)
""" + "UNION ALL".join(
    (PEARSON_SQL if b in NUMERIC else CORRELATION_RATIO_SQL if a in NUMERIC else CRAMERS_V_SQL).format(a=a, b=b)
    for a, b in combinations([*NUMERIC, *CATEGORICAL], 2))

SITE_BOX_PLOTS_SQL = DAILY_SERIES_SQL + """
, v AS (
    SELECT location_id, 'daily_count' AS feature, incident_count AS value FROM daily
    UNION ALL SELECT location_id, 'minute_of_day', hour(occurred_at) * 60 + minute(occurred_at) FROM rows_
), q AS (
    SELECT location_id, feature, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM v GROUP BY ALL
), s AS (
    SELECT v.value, q.*, v.value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM v JOIN q ON v.location_id IS NOT DISTINCT FROM q.location_id AND v.feature = q.feature
)
SELECT location_id, feature, n, q1, median, q3, min(value) FILTER (WHERE inside) AS lower_whisker, max(value) FILTER (WHERE inside) AS upper_whisker,
       count(*) FILTER (WHERE NOT inside) AS n_outliers,
       coalesce(list_sort(list(DISTINCT value) FILTER (WHERE NOT inside)), []) AS outliers
FROM s GROUP BY ALL
"""


def column_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation matrix of the clean incidents: time parts, site, vehicle type, offence and officer, pair by pair."""
    clean = load_clean(spark, tables_dir)
    parts = calendar_columns(F.col("occurred_at")) | {"is_weekend": weekend_flag(F.weekday("occurred_at"))}
    return ops.associations(cut_lineage(clean.select(*(parts[c].alias(c) for c in NUMERIC), *CATEGORICAL)), NUMERIC, CATEGORICAL)


def site_box_plots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot figures of daily counts and of the time of day, for the network and every site."""
    rows = series_rows(cut_lineage(load_clean(spark, tables_dir, COUNT_COLUMNS)))
    minutes = (F.hour("occurred_at") * 60 + F.minute("occurred_at")).cast("bigint")
    values = dense_daily(rows).select(KEY, F.lit("daily_count").alias("feature"), F.col("incident_count").alias("value"), F.lit(1).alias("n")).union(
        rows.groupBy(KEY, minutes.alias("value")).agg(F.count("*").alias("n")).select(KEY, F.lit("minute_of_day"), "value", "n"))
    return ops.box_plots(values, [KEY, "feature"])
