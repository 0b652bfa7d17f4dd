"""Small builders for hand-made test tables."""

import datetime as dt

from roadsight.sources.tables import CLEAN_INCIDENTS, OFFENCE_REPORTS


def clean_rows(spark, rows):
    """rows: (incident_id, occurred_at, offence_code, location_id, vehicle_type, officer_id)."""
    return spark.createDataFrame(rows, CLEAN_INCIDENTS)


def report_rows(spark, rows):
    """rows: dicts with any OFFENCE_REPORTS fields; the rest are null."""
    names = OFFENCE_REPORTS.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], OFFENCE_REPORTS)


def ts(y, m, d, hh=0, mm=0):
    return dt.datetime(y, m, d, hh, mm)
