"""What was known at a past moment, when reports arrive late and are corrected.

A revision of a report holds from its arrival until a higher revision arrives.
So every revision adds one to the count of its site and day when it arrives,
and takes one away when it is superseded.  What was known at a moment is the
sum of these events up to then.

Whole days of arrival are summed per day, the last day per minute, and only the
last minute event by event.  So no task needs all the events of a place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadsight.operators.ingest import flag_reports
from roadsight.operators.series import KEY, join_on_key

#: Days of history behind a forecast.
HISTORY_DAYS = 14


def count_events(reports: DataFrame) -> DataFrame:
    """``location_id, day, moment, change``: changes in the count of clean incidents with a code.

    A null ``moment`` marks what is known only now: revisions without an
    arrival time. Every site's events also count for the network (null site).
    """
    versions = reports.select("report_id", "revision", "received_at", "date_raw", "time_raw", "offence_code", KEY)
    higher = Window.partitionBy("report_id").orderBy(F.desc("revision")).rowsBetween(Window.unboundedPreceding, -1)
    versions = versions.dropDuplicates(["report_id", "revision"]).withColumns({
        "superseded_at": F.min("received_at").over(higher), "replaced": F.count(F.lit(1)).over(higher) > 0})
    counted = flag_reports(versions).where("accepted AND offence_code IS NOT NULL").withColumn("day", F.to_date("occurred_at"))
    # A revision that comes after a higher one never holds.
    held = counted.where("NOT replaced OR superseded_at IS NULL OR received_at < superseded_at")
    added = held.select(KEY, "day", F.col("received_at").alias("moment"), F.lit(1).alias("change"))
    removed = held.where("replaced").select(KEY, "day", F.col("superseded_at").alias("moment"), F.lit(-1).alias("change"))
    per_site = added.union(removed)
    network = per_site.withColumn(KEY, F.lit(None).cast("int"))
    return per_site.where(F.col(KEY).isNotNull()).union(network).groupBy(KEY, "day", "moment").agg(
        F.sum("change").alias("change")).where("change != 0")


def _per_issue_day(events: DataFrame, first: Column, name: str) -> DataFrame:
    """Sum of changes per site and day of issue, over the days of history before it; ``first`` is the earliest such day."""
    per_day = events.groupBy(KEY, "day", "arrived").agg(F.sum("change").alias("change"))
    last = F.date_add("day", HISTORY_DAYS)
    issue_days = per_day.where(first <= last).withColumn("issued_on", F.explode(F.sequence(first, last)))
    return issue_days.groupBy(KEY, "issued_on").agg(F.sum("change").alias(name))


def history_known(forecasts: DataFrame, events: DataFrame) -> DataFrame:
    """Incidents in the two weeks before each forecast: known when it was issued, and known now.

    ``forecasts`` has ``forecast_id, location_id, issued_at``; ``events`` comes
    stored from :func:`count_events`. A forecast without a time of issue has no
    history.
    """
    events = events.withColumn("arrived", F.to_date("moment"))
    now = _per_issue_day(events, F.date_add("day", 1), "known_now")
    days_before = _per_issue_day(events.where("moment IS NOT NULL"), F.date_add(F.greatest("day", "arrived"), 1), "earlier_days")

    # On the day of issue itself: the minutes before, then the events of the last minute.
    same_day = events.where(F.col("day").between(F.date_sub("arrived", HISTORY_DAYS), F.date_sub("arrived", 1)))
    moments = same_day.select(KEY, "moment", "change", F.lit(None).cast("bigint").alias("forecast_id")).union(
        forecasts.select(KEY, "issued_at", F.lit(0), "forecast_id")).withColumns(
        {"issued_on": F.to_date("moment"), "minute": F.hour("moment") * 60 + F.minute("moment"), "asked": F.col("change") == 0})
    upto = Window.partitionBy(KEY, "issued_on", "minute").orderBy("moment", "asked").rowsBetween(Window.unboundedPreceding, 0)
    asked = moments.withColumn("last_minute", F.sum("change").over(upto)).where("asked").select(
        "forecast_id", KEY, F.col("moment").alias("issued_at"), "issued_on", "minute", "last_minute")
    before = Window.partitionBy(KEY, "issued_on").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = moments.groupBy(KEY, "issued_on", "minute").agg(F.sum("change").alias("change")).select(
        KEY, "issued_on", "minute", F.sum("change").over(before).alias("earlier_minutes"))

    known = join_on_key(join_on_key(join_on_key(asked, minutes, ["issued_on", "minute"]), days_before, ["issued_on"]), now, ["issued_on"])
    then = sum((F.coalesce(c, F.lit(0)) for c in ("earlier_minutes", "earlier_days")), F.col("last_minute"))
    return known.select(
        "forecast_id", KEY, "issued_at", then.cast("bigint").alias("known_then"),
        F.coalesce("known_now", F.lit(0)).cast("bigint").alias("known_now")).withColumn(
        "completeness", F.when(F.col("known_now") != 0, F.col("known_then") / F.col("known_now")))
