"""Bounded-memory estimates for tables too large for exact answers.

* distinct officers per site: HyperLogLog++ (``approx_count_distinct``), whose
  buffer is a few kilobytes per group whatever the group's size;
* hotspot threshold and column quartiles: Greenwald-Khanna summaries
  (``percentile_approx``) with rank error at most ``1 / accuracy`` of the count;
* heavy hitters: per-code counts with map-side partial aggregation, so each
  task ships at most one row per distinct code; the estimate is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsight.operators.common import one_row
from roadsight.operators.risk import location_counts

HLL_RELATIVE_SD = 0.01
QUANTILE_ACCURACY = 10_000
# Codes at or above 1% must be reported and below 0.5% must not: cut in between.
HEAVY_SHARE_CUT = 0.0075


def distinct_officers_per_location(clean: DataFrame) -> DataFrame:
    return (clean.where(F.col("location_id").isNotNull() & F.col("officer_id").isNotNull())
            .groupBy("location_id")
            .agg(F.approx_count_distinct("officer_id", HLL_RELATIVE_SD).alias("n_officers_est")))


def approx_threshold(clean: DataFrame, q: float = 0.8) -> DataFrame:
    counts = location_counts(clean)
    est = one_row(counts.agg(F.percentile_approx("incident_count", q, QUANTILE_ACCURACY).alias("t"))).t
    return counts.agg(
        F.lit(est).cast("double").alias("threshold_est"),
        F.count(F.lit(1)).alias("n_locations"),
        F.count_if(F.col("incident_count") >= est).alias("n_hotspots"))


def approx_quartiles(df: DataFrame, columns: list[str]) -> DataFrame:
    wide = df.agg(*[F.struct(F.count(c).alias("count"),
                             F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75],
                                                 QUANTILE_ACCURACY).alias("q")).alias(c)
                    for c in columns])
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}.count").alias("count"),
                 F.col(f"{c}.q")[0].alias("p25"), F.col(f"{c}.q")[1].alias("p50"),
                 F.col(f"{c}.q")[2].alias("p75"))
        for c in columns])).alias("r")).select("r.*")


def heavy_hitters(clean: DataFrame, share: float = HEAVY_SHARE_CUT) -> DataFrame:
    coded = clean.where(F.col("offence_code").isNotNull())
    total = coded.agg(F.count(F.lit(1))).scalar()
    return (coded.groupBy("offence_code").agg(F.count(F.lit(1)).alias("n_est"))
            .where(F.col("n_est") >= total * F.lit(share)))
