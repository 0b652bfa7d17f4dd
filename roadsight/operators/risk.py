"""Site risk: per-location profile, hotspot threshold, weighted score and ranking.

Scale notes:
* Every statistic is one partial/final hash aggregate keyed by ``location_id``;
  the hot site (a tenth or more of all rows) is absorbed by the map-side
  partial aggregate, and no window runs over raw incidents.
* Incidents are read once into per-(site, day) counts, checkpointed to the
  shared checkpoint folder; site statistics are sums over that small table.
* Table-wide scalars (active days, threshold, score bounds) are one-row
  aggregates collected once and applied as literals, with no join.
* The exact 80th percentile uses Spark's ``percentile`` over per-site counts.
  Its buffer holds one entry per *distinct count value*; distinct counts that
  sum to at most N rows number at most sqrt(2N), so the buffer stays small
  even at trillions of rows.  ``approx_threshold`` covers a bounded-error need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadsight.functions.bands import risk_band
from roadsight.operators.common import cut_lineage, one_row

HOTSPOT_QUANTILE = 0.8
# Score weights: total, weekend count, and weekday earliness times total.
W_TOTAL, W_WEEKEND, W_EARLY = 0.6, 0.2, 0.2
# A site leans weekend when more than two sevenths of its rows fall on one.
WEEKEND_SHARE = 2.0 / 7.0
DEFAULT_VEHICLE_TYPE = 2

RISK_COLUMNS = ["location_id", "is_hotspot", "incident_count", "weekend_ratio", "weekend_count",
                "avg_day", "day_std", "incidents_per_day", "risk_score", "normalized_risk"]


def location_counts(clean: DataFrame) -> DataFrame:
    """Non-null offence codes per non-null location."""
    return (clean.where(F.col("location_id").isNotNull())
            .groupBy("location_id").agg(F.count("offence_code").alias("incident_count")))


def hotspot_flag(count_col, threshold_col):
    """1 when the count reaches the threshold (rounded to 9 decimals), else 0."""
    return F.when(count_col >= F.round(threshold_col, 9), 1).otherwise(0)


def site_days(clean: DataFrame) -> DataFrame:
    """Per (location, day): rows and non-null codes.  Null locations are kept.

    This one pre-aggregation is the only pass over incidents; every site
    statistic below is a sum over it (weekday is a function of the day).
    """
    return (clean.groupBy("location_id", F.to_date("occurred_at").alias("date"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count("offence_code").alias("coded")))


def location_profile(days: DataFrame) -> DataFrame:
    """Per location from :func:`site_days`: counts, weekend rows, weekday mean and deviation."""
    dow = F.weekday("date")
    r = F.col("rows")
    prof = (days.where(F.col("location_id").isNotNull()).groupBy("location_id")
            .agg(F.sum("coded").alias("incident_count"),
                 F.sum(F.when(dow >= 5, r).otherwise(0)).alias("weekend_count"),
                 F.sum(r).alias("_rows"), F.sum(r * dow).alias("_s1"), F.sum(r * dow * dow).alias("_s2")))
    return profile_from_sums(prof)


def profile_from_sums(prof: DataFrame) -> DataFrame:
    """avg_day and the sample deviation of the weekday from row, sum and square counts.

    Weekday sums are small integers, so the sums are exact in double precision.
    """
    n = F.col("_rows").cast("double")
    var = (F.col("_s2") - F.col("_s1") * F.col("_s1") / n) / (n - 1)
    return prof.select(
        "location_id", F.col("incident_count").cast("bigint"), F.col("weekend_count").cast("bigint"),
        F.col("_rows").cast("bigint"), (F.col("_s1") / n).alias("avg_day"),
        F.when(n > 1, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("day_std"))


def weekday_sums(days: DataFrame) -> DataFrame:
    """Whole numbers behind a site's weekday mean: its rows and the sum of their weekdays."""
    return days.where(F.col("location_id").isNotNull()).groupBy("location_id").agg(
        F.sum("rows").alias("n_rows"), F.sum(F.col("rows") * F.weekday("date")).alias("weekday_sum"))


def score_profile(profile: DataFrame, active_days: int, q: float = HOTSPOT_QUANTILE) -> DataFrame:
    """Risk table from a per-location profile and the table-wide active-day count."""
    n = F.col("incident_count")
    scored = profile.withColumns({
        "weekend_ratio": F.col("weekend_count") / F.col("_rows"),
        "incidents_per_day": n / F.lit(active_days),
        "risk_score": (F.lit(W_TOTAL) * n + F.lit(W_WEEKEND) * F.col("weekend_count")
                       + F.lit(W_EARLY) * (F.lit(7) - F.col("avg_day")) * n),
    })
    stats = one_row(scored.agg(F.percentile("incident_count", F.lit(q)).alias("threshold"),
                               F.min("risk_score").alias("lo"), F.max("risk_score").alias("hi")))
    lo, hi = stats.lo, stats.hi
    normalized = (F.when(F.lit(hi > lo), (F.col("risk_score") - F.lit(lo)) / F.lit(hi - lo))
                  if lo is not None else F.lit(None).cast("double"))
    return scored.select(
        "location_id",
        hotspot_flag(n, F.lit(stats.threshold)).alias("is_hotspot"),
        n.alias("incident_count"), "weekend_ratio", "weekend_count",
        "avg_day", "day_std", "incidents_per_day", "risk_score",
        normalized.cast("double").alias("normalized_risk"))


def location_risk(clean: DataFrame, q: float = HOTSPOT_QUANTILE) -> DataFrame:
    """The ranked location risk table, one row per non-null location.

    Incidents are read once into per-(site, day) counts, which are
    checkpointed; the active-day count and the threshold/bounds row are one-row
    aggregates over that small table, applied as literals.
    """
    return risk_from_days(cut_lineage(site_days(clean)), q)


def risk_from_days(days: DataFrame, q: float = HOTSPOT_QUANTILE) -> DataFrame:
    """The risk table from stored per-(site, day) counts, which are read several times."""
    active_days = one_row(days.agg(F.count_distinct("date").alias("d"))).d
    return score_profile(location_profile(days), active_days, q)


def risk_history(days: DataFrame, q: float = HOTSPOT_QUANTILE) -> DataFrame:
    """Each site's risk at the end of every month, from all incidents up to then.

    ``days`` comes stored from :func:`site_days`. ``change`` tells when a site
    became a hotspot (``entered``) or stopped being one (``left``). Windows see
    one row per site and month.
    """
    dow, r = F.weekday("date"), F.col("rows")
    sums = {"incident_count": F.sum("coded"), "weekend_count": F.sum(F.when(dow >= 5, r).otherwise(0)), "_rows": F.sum(r), "_s1": F.sum(r * dow)}
    monthly = days.where("location_id is not null").groupBy("location_id", F.trunc("date", "month").alias("month")).agg(
        *(v.alias(k) for k, v in sums.items()))
    span = one_row(days.agg(F.trunc(F.min("date"), "month").alias("first"), F.trunc(F.max("date"), "month").alias("last")))
    spine = monthly.groupBy("location_id").agg(F.min("month").alias("first")).select(
        "location_id", F.explode(F.sequence("first", F.lit(span.last), F.expr("interval 1 month"))).alias("month"))
    upto = Window.partitionBy("location_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    totals = spine.join(monthly, ["location_id", "month"], "left").select("location_id", "month", *(F.sum(k).over(upto).alias(k) for k in sums))
    n = F.col("incident_count")
    scored = cut_lineage(totals.withColumn("risk_score", F.lit(W_TOTAL) * n + F.lit(W_WEEKEND) * F.col("weekend_count")
                                           + F.lit(W_EARLY) * (F.lit(7) - F.col("_s1") / F.col("_rows")) * n))
    bounds = scored.groupBy("month").agg(F.percentile("incident_count", F.lit(q)).alias("threshold"), F.min("risk_score").alias("lo"), F.max("risk_score").alias("hi"))
    flagged = scored.join(bounds, "month").withColumn("is_hotspot", hotspot_flag(n, F.col("threshold")))
    ranks = Window.partitionBy("month").orderBy(F.round("risk_score", 6).desc(), "location_id")
    before = F.lag("is_hotspot", 1, 0).over(Window.partitionBy("location_id").orderBy("month"))
    return flagged.select(
        "month", "location_id", F.row_number().over(ranks).cast("int").alias("risk_rank"), n.cast("bigint").alias("incident_count"),
        F.when(F.col("hi") > F.col("lo"), (F.col("risk_score") - F.col("lo")) / (F.col("hi") - F.col("lo"))).alias("normalized_risk"), "is_hotspot",
        F.when(F.col("is_hotspot") > before, "entered").when(F.col("is_hotspot") < before, "left").alias("change"))


def hotspot_threshold(clean: DataFrame, q: float = HOTSPOT_QUANTILE) -> DataFrame:
    """One row: the threshold, the number of locations and of hotspots."""
    counts = cut_lineage(location_counts(clean))
    threshold = one_row(counts.agg(F.percentile("incident_count", F.lit(q)).alias("t"))).t
    return counts.agg(
        F.lit(threshold).cast("double").alias("threshold"),
        F.count(F.lit(1)).alias("n_locations"),
        F.count_if(hotspot_flag(F.col("incident_count"), F.lit(threshold)) == 1).alias("n_hotspots"))


def risk_order():
    return [F.col("normalized_risk").desc_nulls_last(), F.col("risk_score").desc(),
            F.col("location_id").asc()]


def top_risk_locations(risk: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` riskiest locations, ranked 1..limit (a top-k report)."""
    top = risk.orderBy(*risk_order()).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*risk_order())).cast("int").alias("rank"),
        "location_id", "incident_count", "weekend_ratio", "avg_day", "normalized_risk")


def risk_bands(risk: DataFrame) -> DataFrame:
    return risk.select("location_id", "normalized_risk",
                       risk_band(F.col("normalized_risk")).alias("band"))


def hotspot_labels(clean: DataFrame, risk: DataFrame) -> DataFrame:
    """Each incident flagged 1 when its location is a hotspot.

    A plain left join: AQE turns it into a broadcast join when the location
    table is small at run time and splits the hot site's partition otherwise.
    """
    flags = risk.select("location_id", F.col("is_hotspot").alias("_hot"))
    return (clean.select("incident_id", "location_id", "occurred_at", "vehicle_type")
            .join(flags, "location_id", "left")
            .withColumn("is_hotspot", F.coalesce(F.col("_hot"), F.lit(0)))
            .drop("_hot"))


def location_pattern_vote(clean: DataFrame, top: DataFrame, n_sites: int = 5) -> DataFrame:
    """Vote of the riskiest sites: weekend risk and the vehicle type to watch.

    ``top`` is the ranked output of :func:`top_risk_locations`; the first
    ``n_sites`` rows vote.  The broadcast side holds at most ``n_sites`` rows.
    """
    voters = top.where(F.col("rank") <= n_sites).select("location_id", "weekend_ratio")
    tally = voters.agg(
        F.count_if(F.col("weekend_ratio") > WEEKEND_SHARE).cast("int").alias("n_weekend_leaning"),
        F.count(F.lit(1)).cast("int").alias("n_locations"))
    vehicle = one_row(clean.where(F.col("vehicle_type").isNotNull())
                      .join(F.broadcast(voters.select("location_id")), "location_id", "left_semi")
                      .agg(F.mode("vehicle_type", True).alias("v"))).v
    return tally.select(
        (F.col("n_weekend_leaning") > F.col("n_locations") - F.col("n_weekend_leaning"))
        .alias("weekend_risky"),
        F.lit(DEFAULT_VEHICLE_TYPE if vehicle is None else vehicle).cast("int").alias("vehicle_type"),
        "n_weekend_leaning", "n_locations")
