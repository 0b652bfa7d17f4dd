"""Count events within the periods for which something was valid.

Periods and events never meet as pairs.  Each end of a period asks how many
events of its place came up to that moment; the answer is a sum over whole days,
the minutes of the last day, and the events of the last minute.  So a place with
most of the events is spread over its minutes, and overlapping periods cost one
row per end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadsight.operators.common import cut_lineage

def counts_upto(events: DataFrame, moments: DataFrame, counts: list[str]) -> DataFrame:
    """``place, moment`` and the sum of each of ``counts`` over the place's events up to and at that moment.

    ``events`` has ``place, moment`` and ``counts``; ``moments`` has ``place, moment``. No column may be null.
    """
    asked = moments.select("place", "moment").distinct().withColumns({c: F.lit(0).cast("bigint") for c in counts} | {"asked": F.lit(True)})
    both = cut_lineage(events.groupBy("place", "moment").agg(*(F.sum(c).cast("bigint").alias(c) for c in counts)).withColumn("asked", F.lit(False))
                       .union(asked).withColumns({"day": F.to_date("moment"), "minute": F.date_trunc("minute", "moment")}))
    before = Window.unboundedPreceding, -1

    def earlier(group: list[str], unit: str) -> DataFrame:
        """Sums over the units before each one of its group."""
        window = Window.partitionBy(*group).orderBy(unit).rowsBetween(*before)
        return both.groupBy(*group, unit).agg(*(F.sum(c).alias(c) for c in counts)).select(
            *group, unit, *(F.coalesce(F.sum(c).over(window), F.lit(0)).alias(f"{c}_{unit}s") for c in counts))

    within = Window.partitionBy("place", "minute").orderBy("moment", "asked").rowsBetween(Window.unboundedPreceding, 0)
    last = both.withColumns({c: F.sum(c).over(within) for c in counts}).where("asked")
    summed = last.join(earlier(["place", "day"], "minute"), ["place", "day", "minute"]).join(earlier(["place"], "day"), ["place", "day"])
    return summed.select("place", "moment", *((F.col(c) + F.col(f"{c}_minutes") + F.col(f"{c}_days")).alias(c) for c in counts))


def counts_within(events: DataFrame, periods: DataFrame, counts: list[str]) -> DataFrame:
    """``periods`` (``place, valid_from, valid_to``) with the sums of ``counts`` over events after its start, up to its end.

    A period that doesn't end after its start has none.
    """
    real = F.col("valid_to") > F.col("valid_from")
    ends = periods.where(real).select("place", F.explode(F.array("valid_from", "valid_to")).alias("moment"))
    upto = cut_lineage(counts_upto(events, ends, counts))
    first, last = (upto.toDF("place", end, *(f"{c}_{end}" for c in counts)) for end in ("valid_from", "valid_to"))
    return periods.join(first, ["place", "valid_from"], "left").join(last, ["place", "valid_to"], "left").select(
        *(periods[c] for c in periods.columns),
        *(F.when(real, F.col(f"{c}_valid_to") - F.col(f"{c}_valid_from")).otherwise(0).cast("bigint").alias(c) for c in counts))
