"""Daily and hourly series: gap filling, bounds, trailing history, decomposition.

A *series* is identified by ``location_id``; the network-wide series carries a
null ``location_id``.  Running the network and every site through the same
window specs (``partitionBy("location_id")``) keeps one code path for one
series or many thousands; joins on the key are null-safe.

Scale notes: only the first aggregate reads incident-sized data; everything
after it handles (series x day) or (series x hour) rows.  Windows partition by
the series key, so each window task holds one series' days, never raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


KEY = "location_id"
PERIOD = 7


def series_rows(clean: DataFrame, network: bool = True, locations: bool = True) -> DataFrame:
    """Incident rows tagged with the series they count towards."""
    parts = []
    if network:
        parts.append(clean.select(F.lit(None).cast("int").alias(KEY), "occurred_at", "offence_code"))
    if locations:
        parts.append(clean.where(F.col(KEY).isNotNull()).select(KEY, "occurred_at", "offence_code"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def join_on_key(left: DataFrame, right: DataFrame, other: list[str], how: str = "left") -> DataFrame:
    """Join two series tables on the (null-safe) series key plus ``other`` columns.

    Output keeps the left side's key columns under their plain names and the
    right side's remaining columns.
    """
    l, r = left.alias("_l"), right.alias("_r")
    cond = F.col(f"_l.{KEY}").eqNullSafe(F.col(f"_r.{KEY}"))
    for c in other:
        cond = cond & (F.col(f"_l.{c}") == F.col(f"_r.{c}"))
    keys = [KEY, *other]
    rest = [c for c in right.columns if c not in keys]
    return l.join(r, cond, how).select(*[F.col(f"_l.{c}").alias(c) for c in left.columns],
                                       *[F.col(f"_r.{c}").alias(c) for c in rest])


def dense_daily(rows: DataFrame, start: Column | None = None, end: Column | None = None) -> DataFrame:
    """Gap-free daily counts of non-null codes per series, from first to last day.

    ``start``/``end`` optionally clip the span (a guard against mistyped years).
    """
    return _without_gaps(rows.groupBy(KEY, F.to_date("occurred_at").alias("date")).agg(F.count("offence_code").alias("n")), start, end)


def _without_gaps(counts: DataFrame, start: Column | None = None, end: Column | None = None) -> DataFrame:
    """Daily counts ``n`` with a row of 0 for every day missing in between.

    Each day also gives the missing days up to the next one, so the counts are read once.
    """
    days = F.sequence("first", F.coalesce(F.date_sub("next", 1), "first"))
    dense = counts.where("date IS NOT NULL").withColumnRenamed("date", "first").withColumn(
        "next", F.lead("first").over(Window.partitionBy(KEY).orderBy("first"))).select(KEY, "first", "n", F.explode(days).alias("date"))
    if start is not None:
        dense = dense.where(F.col("date") >= start)
    if end is not None:
        dense = dense.where(F.col("date") <= end)
    return dense.select(KEY, "date", F.when(F.col("date") == F.col("first"), F.col("n")).otherwise(0).alias("incident_count"))


def _with_network(counts: DataFrame, part: str) -> DataFrame:
    """Counts ``n`` per site and ``part``, with those of the network, which also has the incidents without a site."""
    network = F.lit(None).cast("int")
    series = F.when(F.col(KEY).isNull(), F.array(network)).otherwise(F.array(F.col(KEY), network))
    return counts.select(F.explode(series).alias(KEY), part, "n").groupBy(KEY, part).agg(F.sum("n").alias("n"))


def daily_counts(clean: DataFrame) -> DataFrame:
    """The network's gap-free daily count."""
    return dense_daily(series_rows(clean, network=True, locations=False)).select(
        "date", "incident_count")


def daily_counts_by_location(clean: DataFrame) -> DataFrame:
    return dense_daily(series_rows(clean, network=False, locations=True))


def daily_series(clean: DataFrame) -> DataFrame:
    """Network (null key) and every site as dense daily series, in one table."""
    per_site = clean.groupBy(KEY, F.to_date("occurred_at").alias("date")).agg(F.count("offence_code").alias("n"))
    return _without_gaps(_with_network(per_site, "date"))


def weekly_counts_top(clean: DataFrame, k: int = 5) -> DataFrame:
    """Weekly counts of the k busiest sites; weeks end on Sunday; observed weeks only.

    The broadcast side is the k chosen sites.
    """
    sited = clean.where(F.col(KEY).isNotNull())
    top = (sited.groupBy(KEY).agg(F.count("offence_code").alias("n"))
           .orderBy(F.col("n").desc(), F.col(KEY).asc()).limit(k).select(KEY))
    d = F.to_date("occurred_at")
    return (sited.join(F.broadcast(top), KEY, "left_semi")
            .groupBy(KEY, F.date_add(d, F.lit(6) - F.weekday(d)).alias("week_end"))
            .agg(F.count("offence_code").alias("incident_count")))


def history_bounds(daily: DataFrame, lag_days: int = 14, horizon: int = 7) -> DataFrame:
    b = daily.groupBy(KEY).agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                               F.count(F.lit(1)).alias("n_days"))
    return b.select(KEY, "first_date", "last_date", "n_days",
                    (F.col("n_days") >= lag_days).alias("has_lag_history"),
                    F.date_add("last_date", 1).alias("horizon_start"),
                    F.date_add("last_date", horizon).alias("horizon_end"))


def trailing_history(daily: DataFrame, n: int = 14) -> DataFrame:
    w = Window.partitionBy(KEY).orderBy(F.col("date").desc())
    return (daily.withColumn("days_back", F.row_number().over(w)).where(F.col("days_back") <= n)
            .select(KEY, "date", F.col("days_back").cast("int"), "incident_count"))


def decompose(daily: DataFrame, period: int = PERIOD) -> DataFrame:
    """Additive split into centred moving-average trend, phase season and residual.

    Series shorter than two periods are skipped.  For an odd period the trend
    is the mean of ``period`` rows centred on the date.
    """
    half = period // 2
    by_key = Window.partitionBy(KEY)
    ordered = by_key.orderBy("date")
    frame = ordered.rowsBetween(-half, half)
    y = F.col("incident_count")
    with_trend = (daily
                  .withColumn("_len", F.count(F.lit(1)).over(by_key))
                  .where(F.col("_len") >= 2 * period)
                  .withColumn("trend", F.when(F.count(F.lit(1)).over(frame) == 2 * half + 1,
                                              F.avg(y).over(frame)))
                  .withColumn("phase", F.pmod(F.datediff("date", F.min("date").over(by_key)), F.lit(period))))
    by_phase = Window.partitionBy(KEY, "phase")
    with_means = (with_trend
                  .withColumn("_pm", F.avg(y - F.col("trend")).over(by_phase))
                  .withColumn("_rows_in_phase", F.count(F.lit(1)).over(by_phase)))
    mean_of_means = F.sum(F.col("_pm") / F.col("_rows_in_phase")).over(by_key) / F.lit(period)
    seasonal = with_means.withColumn("seasonal", F.col("_pm") - mean_of_means)
    return seasonal.select(KEY, "date", "incident_count", "trend", "seasonal",
                           (y - F.col("trend") - F.col("seasonal")).alias("residual"))


def unusual_days(parts: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Days whose residual lies more than ``deviations`` standard deviations from 0, per series.

    Series without a measurable spread have no such days.
    """
    spread = F.stddev_samp("residual").over(Window.partitionBy(KEY))
    scored = parts.withColumn("_std", spread).where("residual IS NOT NULL AND _std >= 0.000000001").withColumn(
        "score", F.round(F.col("residual") / F.col("_std"), 9))
    return scored.where(F.abs("score") > deviations).select(
        KEY, "date", "incident_count", (F.col("trend") + F.col("seasonal")).alias("expected"), "score",
        F.when(F.col("score") > 0, "high").otherwise("low").alias("direction"))


def decomposition_summary(parts: DataFrame, period: int = PERIOD) -> DataFrame:
    """Per series: mean trend step, peak/trough weekday of the first period, residual spread."""
    ordered = Window.partitionBy(KEY).orderBy("date")
    step = F.col("trend") - F.lag("trend").over(ordered)
    s = F.round("seasonal", 9)
    staged = parts.withColumns({"_step": step, "_rn": F.row_number().over(ordered),
                                "_name": F.date_format("date", "EEEE")})
    first = F.col("_rn") <= period
    return staged.groupBy(KEY).agg(
        F.avg("_step").alias("trend_slope"),
        F.max_by(F.when(first, F.col("_name")),
                 F.when(first, F.struct(s.alias("s"), (-F.col("_rn")).alias("r")))).alias("peak_day"),
        F.min_by(F.when(first, F.col("_name")),
                 F.when(first, F.struct(s.alias("s"), F.col("_rn").alias("r")))).alias("trough_day"),
        F.stddev_samp("residual").alias("residual_std"))


def dense_hourly(clean: DataFrame) -> DataFrame:
    """24 rows per series (network and each site): non-null codes per hour, zeros included."""
    per_site = clean.groupBy(KEY, F.hour("occurred_at").alias("hour")).agg(F.count("offence_code").alias("n"))
    by_hour = _with_network(per_site, "hour").groupBy(KEY).agg(F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("by_hour"))
    return by_hour.select(KEY, "by_hour", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")).select(
        KEY, "hour", F.coalesce(F.try_element_at("by_hour", "hour"), F.lit(0)).alias("n"))


def top_hours(hourly: DataFrame, value: str = "n", k: int = 3) -> DataFrame:
    """The k hours with the largest ``value`` per series; ties to the earlier hour."""
    ranked = F.array_sort(F.collect_list(F.struct((-F.col(value)).alias("neg"), F.col("hour"))))
    return hourly.groupBy(KEY).agg(
        F.transform(F.slice(ranked, 1, k), lambda x: x["hour"].cast("int")).alias("peak_hours"))
