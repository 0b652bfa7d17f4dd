"""Turning raw offence reports into the clean incident table.

A report may arrive several times (re-deliveries are identical rows) and may be
corrected later by a higher revision.  Only the latest revision of a report
counts: it is accepted when its date and clock value parse, otherwise the whole
report is quarantined (an older revision is never used instead).

Scale notes: the latest revision is one ``groupBy(report_id)`` with a partial
aggregate before the shuffle, so re-deliveries and superseded revisions are
dropped map-side.  ``report_id`` is near-unique, so there is no hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadsight.functions.clock import clock_minute, dotted_date, time_on

CLEAN_COLUMNS = ["incident_id", "occurred_at", "offence_code", "location_id",
                 "vehicle_type", "officer_id"]

# Fields the clean and quarantine tables need from a report's latest revision.
CLEAN_FIELDS = ["date_raw", "time_raw", "offence_code", "location_id", "vehicle_type", "officer_id"]
# All report fields (kept by the stored report table of the batch upsert).
REPORT_FIELDS = ["received_at", "batch_name", *CLEAN_FIELDS]

REASONS = ["bad_date", "bad_time", "time_over_24"]


def latest_revisions(reports: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One row per report_id: its highest revision.

    Rows sharing (report_id, revision) are identical, so ``max`` over a struct
    led by the revision picks the latest revision unambiguously.  Only
    ``fields`` travel through the shuffle (Catalyst cannot prune inside the
    struct), so callers name what they need.
    """
    fields = fields or CLEAN_FIELDS
    latest = reports.groupBy("report_id").agg(
        F.max(F.struct("revision", *fields)).alias("_latest"))
    return latest.select("report_id", "_latest.*")


def rejection_flags(day: Column, time_raw: Column) -> dict[str, Column]:
    """The three (overlapping) reasons a report is rejected; ``day`` is its parsed date."""
    return {
        "bad_date": day.isNull(),
        "bad_time": F.coalesce(time_raw.isNull() | (time_raw < 0) | (clock_minute(time_raw) > 59),
                               F.lit(True)),
        "time_over_24": F.coalesce(time_raw >= 24, F.lit(False)),
    }


def flag_reports(latest: DataFrame) -> DataFrame:
    """Add the rejection flags, ``accepted`` and the parsed ``occurred_at``.

    The date text is parsed once for all of them.
    """
    parsed = latest.withColumn("_day", dotted_date(F.col("date_raw")))
    flagged = parsed.withColumns(rejection_flags(F.col("_day"), F.col("time_raw")))
    return flagged.withColumns({
        "accepted": ~(F.col("bad_date") | F.col("bad_time") | F.col("time_over_24")),
        "occurred_at": time_on(F.col("_day"), F.col("time_raw")),
    }).drop("_day")


def clean_from_flagged(flagged: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Accepted reports with those clean columns that ``flagged`` carries, and the ``extra`` ones."""
    return flagged.where("accepted").withColumnRenamed("report_id", "incident_id").select(
        *[c for c in CLEAN_COLUMNS if c == "incident_id" or c in flagged.columns], *(extra or []))


def quarantine_from_flagged(flagged: DataFrame) -> DataFrame:
    return (flagged.where(~F.col("accepted"))
            .select("report_id", "revision", "date_raw", "time_raw", *REASONS))


def flagged_latest(reports: DataFrame, fields: list[str] | None = None) -> DataFrame:
    return flag_reports(latest_revisions(reports, fields))


def clean_incidents(reports: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The clean incident table: latest accepted revision of every report.

    With ``columns``, only what these need goes through the revision shuffle.
    """
    columns = columns or CLEAN_COLUMNS
    fields = ["date_raw", "time_raw", *[c for c in columns if c in CLEAN_FIELDS]]
    return clean_from_flagged(flagged_latest(reports, fields)).select(*columns)


def quarantined_reports(reports: DataFrame) -> DataFrame:
    """Reports whose latest revision is rejected, with the reason flags."""
    return quarantine_from_flagged(flagged_latest(reports))


def rejection_tally(reports: DataFrame, flagged: DataFrame | None = None) -> DataFrame:
    """Data-quality counts of one ingest run as (measure, n) rows."""
    flagged = flagged if flagged is not None else flagged_latest(reports)
    rows_read = reports.agg(F.count(F.lit(1))).scalar()
    per_report = flagged.agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("accepted")).alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
        *[F.count_if(~F.col("accepted") & F.col(r)).alias(r) for r in REASONS],
    ).withColumn("rows_read", rows_read)
    per_report = per_report.withColumn("superseded_rows", F.col("rows_read") - F.col("reports"))
    measures = ["rows_read", "reports", "accepted", "rejected", *REASONS, "superseded_rows"]
    return per_report.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("bigint").alias("n")) for m in measures
    ])).alias("m")).select("m.*")
