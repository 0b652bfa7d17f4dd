"""Day-by-day outlook: risk per day, hours to watch, vehicle type and a score.

Two rule sets: fixed weekday rules when no site data is at hand, and the vote
of the riskiest sites otherwise.  Site inputs (the vote, the peak hours) are
one-row scalars attached to every date, so no join fans out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadsight.functions.bands import risk_band
from roadsight.functions.display import hours_text, iso_date_text, long_date_text, percent_text, tenths_text
from roadsight.operators.series import KEY, dense_hourly, top_hours

# Fixed rules: hours to watch, vehicle type, and risk weights per level.
FALLBACK_HOURS = [8, 12, 17]
FALLBACK_VEHICLE = 2
RISK_WEIGHTS = {"HIGH": 1.0, "MEDIUM": 0.7, "LOW": 0.5}
# Weekday rules (Monday = 0): Tuesday and Friday HIGH, weekend MEDIUM, else LOW.
HIGH_DAYS = [1, 4]
WEEKEND_DAYS = [5, 6]


def rounded_forecast(value: Column) -> Column:
    """Floored at 0 and rounded half up to 2 decimals."""
    return F.round(F.greatest(F.lit(0.0), value), 2)


def _weight(level: Column) -> Column:
    expr = F.lit(None).cast("double")
    for name, w in RISK_WEIGHTS.items():
        expr = F.when(level == name, F.lit(w)).otherwise(expr)
    return expr


def _base(forecasts: DataFrame) -> DataFrame:
    dow = F.weekday("date")
    return forecasts.select("date", "predicted_count", dow.alias("day_of_week"),
                            F.date_format("date", "EEEE").alias("day_name"))


def rule_outlook(forecasts: DataFrame) -> DataFrame:
    """``forecasts``: (date, predicted_count).  Fixed weekday rules, no site data."""
    base = _base(forecasts)
    dow = F.col("day_of_week")
    risk = (F.when(dow.isin(HIGH_DAYS), "HIGH").when(dow.isin(WEEKEND_DAYS), "MEDIUM")
            .otherwise("LOW"))
    return base.withColumn("day_risk", risk).select(
        "date", "predicted_count", "day_of_week", "day_name", "day_risk",
        F.array(*[F.lit(h) for h in FALLBACK_HOURS]).alias("top_hours"),
        F.lit(FALLBACK_VEHICLE).alias("recommended_vehicle_type"),
        (F.col("predicted_count") / 10 * _weight(F.col("day_risk"))).alias("risk_score"),
        F.lit("fallback").alias("data_source"))


def pattern_outlook(forecasts: DataFrame, vote: DataFrame, peak_hours: Column) -> DataFrame:
    """Site-pattern rules: HIGH when the day's weekend status matches the sites' vote."""
    from roadsight.operators.common import one_row
    v = one_row(vote.select("weekend_risky", "vehicle_type"))
    base = _base(forecasts)
    is_weekend = F.col("day_of_week").isin(WEEKEND_DAYS)
    risk = F.when(is_weekend == F.lit(bool(v.weekend_risky)), "HIGH").otherwise("MEDIUM")
    return base.withColumn("day_risk", risk).select(
        "date", "predicted_count", "day_of_week", "day_name", "day_risk",
        peak_hours.alias("top_hours"),
        F.lit(v.vehicle_type).cast("int").alias("recommended_vehicle_type"),
        (F.col("predicted_count") / 10 * _weight(F.col("day_risk"))).alias("risk_score"),
        F.lit("api").alias("data_source"))


def site_watch_list(clean: DataFrame, site_risk: DataFrame) -> DataFrame:
    """Per site: its peak hours, most frequent vehicle type (ties to the smaller) and risk band."""
    vehicles = clean.where("vehicle_type IS NOT NULL").groupBy(KEY).agg(F.mode("vehicle_type", True).alias("vehicle"))
    return site_risk.select(KEY, risk_band(F.col("normalized_risk")).alias("band")).join(
        top_hours(dense_hourly(clean)), KEY, "left").join(vehicles, KEY, "left").select(
        KEY, "peak_hours", F.coalesce("vehicle", F.lit(FALLBACK_VEHICLE)).alias("vehicle_type"), "band")


def patrol_plan(forecasts: DataFrame, sites: DataFrame) -> DataFrame:
    """Rank the sites of each day by forecast offences; a window holds one day's sites."""
    order = Window.partitionBy("date").orderBy(F.desc("predicted_count"), KEY)
    return forecasts.join(sites, KEY).select(
        "date", KEY, F.row_number().over(order).alias("priority"), "predicted_count",
        F.date_format("date", "EEEE").alias("day_name"), "peak_hours", "vehicle_type", "band")


def _texts(rows: DataFrame, section: str, item: Column, fields: dict[str, Column]) -> DataFrame:
    """One row per field of each row, as finished text."""
    shown = F.array(*[F.struct(F.lit(name).alias("field"), text.alias("text")) for name, text in fields.items()])
    return rows.select(F.lit(section).alias("section"), item.alias("item"), F.inline(shown))


def outlook_texts(outlook: DataFrame) -> DataFrame:
    return _texts(outlook, "outlook", iso_date_text(F.col("date")), {
        "title": long_date_text(F.col("date")),
        "predicted_count": F.format_string("%.2f", "predicted_count"),
        "day_risk": F.col("day_risk"),
        "recommended_vehicle_type": F.col("recommended_vehicle_type").cast("string"),
        "top_hours": hours_text(F.col("top_hours"))})


def site_texts(sites: DataFrame) -> DataFrame:
    site = F.col(KEY).cast("string")
    return _texts(sites, "location", site, {
        "title": F.concat(F.lit("Location "), site),
        "incident_count": F.col("incident_count").cast("string"),
        "weekend_ratio": percent_text(F.col("weekend_count"), F.col("n_rows")),
        "avg_day": tenths_text(F.col("weekday_sum"), F.col("n_rows")),
        "risk": F.concat(risk_band(F.col("normalized_risk")), F.lit(" Risk")),
        "top_hours": hours_text(F.col("peak_hours"))})
