"""Statistics of the days before each date, for daily series and for the time of day.

Every day is summed up once: its count, and how many incidents it has in each
minute of the day.  A window of any length adds up the summaries of its days, so
incidents are read once, and a day has at most 1,440 rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadsight.operators.common import spread
from roadsight.operators.series import KEY, join_on_key

WINDOWS = [7, 14]
#: Rows of a task that adds up windows; they are only a few numbers wide.
TASK_ROWS = 1_000_000
QUANTILES = {"minute_p25": 0.25, "minute_p50": 0.5, "minute_p75": 0.75}


def rolling_counts(daily: DataFrame, days: int) -> DataFrame:
    """Mean, deviation, median and range of the ``days`` counts before each date that has so many."""
    frame = Window.partitionBy(KEY).orderBy("date").rowsBetween(-days, -1)
    n = F.col("incident_count")
    held = daily.select(KEY, "date", F.lit(days).alias("window_days"), F.avg(n).over(frame).alias("mean_count"), F.stddev_samp(n).over(frame).alias("std_count"),
                        F.sort_array(F.collect_list(n).over(frame)).alias("counts")).where(F.size("counts") == days)
    middle = (F.col("counts")[(days - 1) // 2] + F.col("counts")[days // 2]) / 2
    return held.select(KEY, "date", "window_days", "mean_count", "std_count", middle.alias("median_count"),
                       F.col("counts")[0].alias("min_count"), F.col("counts")[days - 1].alias("max_count"))


def rolling_minutes(rows: DataFrame, windows: list[int]) -> DataFrame:
    """Number of incidents in the days before each date, and quartiles of their minute of the day.

    A quartile is the value at rank ``q n``, rounded up. Dates without incidents before them are left out.
    """
    minute = F.hour("occurred_at") * 60 + F.minute("occurred_at")
    per_day = rows.groupBy(KEY, F.to_date("occurred_at").alias("day"), minute.alias("minute")).agg(F.count("*").alias("n"))
    ahead = F.array(*(F.struct(F.lit(w).alias("window_days"), F.lit(k).alias("days_ahead")) for w in windows for k in range(1, w + 1)))
    keys = [KEY, "date", "window_days"]
    n = rows.count()
    per_day = spread(per_day, n, KEY, "day", "minute", each=TASK_ROWS // 5)  # each row is due in many windows
    due = per_day.select(KEY, "minute", "n", "day", F.inline(ahead)).select(KEY, F.date_add("day", F.col("days_ahead")).alias("date"), "window_days", "minute", "n")
    # Windows are dealt out before they are added up: their days lie in different tasks, so sums there would only fill memory.
    merged = spread(due, n * sum(windows), *keys, each=TASK_ROWS).groupBy(*keys, "minute").agg(F.sum("n").alias("n"))
    own = Window.partitionBy(*keys)
    ranked = merged.withColumns({"upto": F.sum("n").over(own.orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)), "total": F.sum("n").over(own)})

    def at(q: float) -> Column:
        return F.min(F.when(F.col("upto") >= F.ceil(q * F.col("total")), F.col("minute"))).cast("int")

    return ranked.groupBy(*keys).agg(F.sum("n").alias("n_incidents"), *(at(q).alias(name) for name, q in QUANTILES.items()))


def rolling_statistics(daily: DataFrame, rows: DataFrame, windows: list[int] | None = None) -> DataFrame:
    """Both for every series, date and window length; ``daily`` are the dense counts of the incidents in ``rows``."""
    windows = windows or WINDOWS
    counts = rolling_counts(daily, windows[0])
    for days in windows[1:]:
        counts = counts.union(rolling_counts(daily, days))
    return join_on_key(counts, rolling_minutes(rows, windows), ["date", "window_days"]).fillna(0, ["n_incidents"])
