"""Exact, linearly interpolated quantiles that never gather a column in one task.

Spark's ``percentile`` keeps a map of every distinct value in one aggregation
buffer, which is fine for a few thousand distinct values and hopeless for a
near-unique column such as a report number at trillions of rows.  Here:

1. count each distinct value (a partial/final aggregate);
2. range-partition the distinct values into ``partitions`` contiguous slices
   (Spark samples the boundaries);
3. prefix-sum the counts inside each slice and offset each slice by the total
   of the slices before it (a table of ``partitions`` rows per column);
4. pick the values at the two ranks around ``q * (n - 1)`` with a broadcast
   join against the tiny table of wanted ranks, and interpolate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadsight.operators.common import cut_lineage


def exact_quantiles(long: DataFrame, quantiles: list[float], partitions: int | None = None) -> DataFrame:
    """Quantiles of ``value`` per ``column_name`` in a long (column_name, value) table.

    Returns ``(column_name, q, quantile)`` rows; nulls are ignored.  ``value``
    must be numeric.  The interpolation matches ``quantile_cont``: position
    ``q * (n - 1)`` between the order statistics around it.  ``partitions``
    defaults to the session's shuffle partitions.
    """
    counts = (long.where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c")))
    slices = ([partitions] if partitions else []) + ["column_name", "value"]
    # Slice borders are sampled, so the slices are written once and then read by every step.
    sliced = cut_lineage(counts.repartitionByRange(*slices).withColumn("slice", F.spark_partition_id()))
    within = sliced.withColumn("cum", F.sum("c").over(
        Window.partitionBy("column_name", "slice").orderBy("value")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    slice_totals = within.groupBy("column_name", "slice").agg(F.sum("c").alias("t"))
    offsets = slice_totals.withColumn("offset", F.sum("t").over(
        Window.partitionBy("column_name").orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1))).fillna(0, ["offset"])
    offsets = offsets.select(F.col("column_name").alias("_oc"), F.col("slice").alias("_os"), "offset")
    ranked = (within.join(F.broadcast(offsets),
                          (within.column_name == offsets._oc) & (within.slice == offsets._os))
              .select("column_name", "value",
                      (F.col("offset") + F.col("cum") - F.col("c")).alias("first_rank"),
                      (F.col("offset") + F.col("cum") - 1).alias("last_rank")))
    totals = slice_totals.groupBy("column_name").agg(F.sum("t").alias("n"))
    wanted = (totals.select("column_name", "n", F.explode(F.array(
                  *[F.lit(float(q)) for q in quantiles])).alias("q"))
              .withColumn("pos", F.col("q") * (F.col("n") - 1))
              .withColumn("lo_rank", F.floor("pos"))
              .withColumn("hi_rank", F.least(F.floor("pos") + 1, F.col("n") - 1)))
    wanted_ranks = wanted.select(F.col("column_name").alias("_wc"), "q", F.explode(F.array(
        F.struct(F.lit("lo").alias("side"), F.col("lo_rank").alias("rank")),
        F.struct(F.lit("hi").alias("side"), F.col("hi_rank").alias("rank")))).alias("w")
    ).select("_wc", "q", "w.side", "w.rank")
    picked = (ranked.join(F.broadcast(wanted_ranks),
                          (ranked.column_name == wanted_ranks._wc)
                          & (wanted_ranks["rank"] >= ranked.first_rank)
                          & (wanted_ranks["rank"] <= ranked.last_rank))
              .select("column_name", "q", "side", "value"))
    pivot = picked.groupBy("column_name", "q").agg(
        F.max(F.when(F.col("side") == "lo", F.col("value"))).alias("lo_v"),
        F.max(F.when(F.col("side") == "hi", F.col("value"))).alias("hi_v"))
    wanted = wanted.select(F.col("column_name").alias("_pc"), F.col("q").alias("_pq"), "pos", "lo_rank")
    return (pivot.join(wanted, (pivot.column_name == wanted._pc) & (pivot.q == wanted._pq))
            .select("column_name", "q",
                    (F.col("lo_v") + (F.col("pos") - F.col("lo_rank")) * (F.col("hi_v") - F.col("lo_v")))
                    .alias("quantile")))
