"""Profiling: column info, descriptive statistics, nulls, value counts, histograms.

All statistics come from one wide aggregate or from (column, value) counts, so
each is a partial/final aggregate.  Ranked outputs ("top 10 per column") use a
``row_number`` window that Spark turns into a partial top-k before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadsight.functions.calendar import DAY_NAMES, DAY_PART_SCHEMES, calendar_columns, day_part
from roadsight.functions.text import is_numeric_text
from roadsight.operators.common import cut_lineage
from roadsight.operators.quantiles import exact_quantiles

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)
CATEGORICAL_COLUMNS = ["offence_code", "location_id", "vehicle_type", "officer_id"]


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _long(rows: list[Column]) -> Column:
    return F.explode(F.array(*rows))


def column_info(df: DataFrame) -> DataFrame:
    """Position, type and non-null count of every column, plus the row count."""
    aggs = [F.count_if(~_missing(df, f.name)).alias(f"c{i}") for i, f in enumerate(df.schema.fields)]
    wide = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    return wide.select(_long([
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"c{i}").alias("non_null"), F.col("rows").alias("rows"))
        for i, f in enumerate(df.schema.fields)]).alias("r")).select("r.*")


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column (NaN counts as missing, empty text does not)."""
    wide = df.agg(*[F.count_if(_missing(df, f.name)).alias(f"c{i}")
                    for i, f in enumerate(df.schema.fields)])
    return wide.select(_long([
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"c{i}").alias("n_null"))
        for i, f in enumerate(df.schema.fields)]).alias("r")).select("r.*")


def describe_columns(df: DataFrame, numeric: list[str], text: list[str],
                     partitions: int = 64) -> DataFrame:
    """count/mean/std/min/quartiles/max for numbers; count/distinct/top/freq for text."""
    num_stats = df.agg(*[
        F.struct(F.count(c).alias("count"), F.avg(c).cast("double").alias("mean"),
                 F.stddev_samp(c).alias("std"), F.min(c).cast("double").alias("min"),
                 F.max(c).cast("double").alias("max")).alias(c)
        for c in numeric]) if numeric else None
    num_rows = num_stats.select(_long([
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`.*")) for c in numeric]).alias("r")
    ).select("r.*") if numeric else None
    long_num = df.select(_long([
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in numeric]).alias("r")).select("r.*")
    quart = (exact_quantiles(long_num, [0.25, 0.5, 0.75], partitions)
             .groupBy("column_name").agg(
                 F.max(F.when(F.col("q") == 0.25, F.col("quantile"))).alias("p25"),
                 F.max(F.when(F.col("q") == 0.5, F.col("quantile"))).alias("p50"),
                 F.max(F.when(F.col("q") == 0.75, F.col("quantile"))).alias("p75")))
    numeric_part = (num_rows.join(quart, "column_name", "left")
                    .select("column_name", F.col("count").cast("bigint"), "mean", "std", "min",
                            "p25", "p50", "p75", "max",
                            F.lit(None).cast("bigint").alias("distinct"),
                            F.lit(None).cast("string").alias("top"),
                            F.lit(None).cast("bigint").alias("freq")))
    long_text = (df.select(_long([
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in text]).alias("r")).select("r.*").where(F.col("value").isNotNull()))
    vc = long_text.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_col = vc.groupBy("column_name").agg(F.sum("n").alias("count"),
                                            F.count(F.lit(1)).alias("distinct"),
                                            F.max("n").alias("freq"))
    peak = per_col.select(F.col("column_name").alias("_c"), F.col("freq").alias("_n"))
    top = (vc.join(F.broadcast(peak), (vc.column_name == peak._c) & (vc.n == peak._n))
           .groupBy("column_name").agg(F.min("value").alias("top")))
    all_text = spark_text_columns(df, text)
    text_part = (all_text.join(per_col, "column_name", "left").join(top, "column_name", "left")
                 .select("column_name", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
                         *[F.lit(None).cast("double").alias(x)
                           for x in ["mean", "std", "min", "p25", "p50", "p75", "max"]],
                         F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint").alias("distinct"),
                         "top", F.col("freq").cast("bigint")))
    return numeric_part.unionByName(text_part)


def spark_text_columns(df: DataFrame, text: list[str]) -> DataFrame:
    """A one-column table listing ``text`` (so all-null columns still get a row)."""
    return df.sparkSession.createDataFrame([(c,) for c in text], "column_name string")


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, n) for every non-null value; integers as plain decimals."""
    long = df.select(_long([
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns]).alias("r")).select("r.*").where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def distinct_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    counts = value_counts(df, columns).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_distinct"))
    return (spark_text_columns(df, columns).join(counts, "column_name", "left")
            .select("column_name", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct")))


def _sort_number(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    return F.col(name).cast("double") if isinstance(dtype, NUMERIC_TYPES) else F.lit(None).cast("double")


def top_values(df: DataFrame, columns: list[str], k: int = 10) -> DataFrame:
    """The k most frequent values per column; ties by ascending value."""
    long = df.select(_long([
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                 _sort_number(df, c).alias("num"))
        for c in columns]).alias("r")).select("r.*").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value", "num").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("num").asc_nulls_last(),
                                                  F.col("value").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("column_name", F.col("rank").cast("int"), "value", "n"))


def histograms(df: DataFrame, columns: list[str]) -> DataFrame:
    """Equal-width histograms with max + 1 bins over [min, max], empty bins included."""
    long = df.select(_long([
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
        for c in columns]).alias("r")).select("r.*").where(F.col("v").isNotNull())
    bounds = long.groupBy("column_name").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    bounds = (bounds.withColumn("bins", F.greatest(F.lit(1), F.floor(F.col("hi")).cast("int") + 1))
              .withColumn("w", (F.col("hi") - F.col("lo")) / F.col("bins")))
    raw_bin = F.floor((F.col("v") - F.col("lo")) / F.col("w")).cast("int")
    binned = (long.join(F.broadcast(bounds), "column_name")
              .withColumn("bin", F.when(F.col("hi") == F.col("lo"), 0)
                          .otherwise(F.least(raw_bin, F.col("bins") - 1)))
              .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n")))
    spine = bounds.select("column_name", "lo", "w",
                          F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin"))
    return (spine.join(binned, ["column_name", "bin"], "left")
            .select("column_name", F.col("bin").cast("int"),
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_start"),
                    (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_end"),
                    F.coalesce(F.col("n"), F.lit(0)).alias("n")))


def earliest(clean: DataFrame, n: int = 5) -> DataFrame:
    order = [F.col("occurred_at").asc(), F.col("incident_id").asc()]
    top = clean.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *clean.columns)


def officer_workload(clean: DataFrame) -> DataFrame:
    return (clean.where(F.col("officer_id").isNotNull()).groupBy("officer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("location_id").alias("n_locations"),
        F.count_distinct(F.to_date("occurred_at")).alias("active_days"),
        F.min("occurred_at").alias("first_at"),
        F.max("occurred_at").alias("last_at")))


def calendar_features(clean: DataFrame) -> DataFrame:
    ts = F.col("occurred_at")
    cols = calendar_columns(ts)
    return clean.select("incident_id", "occurred_at",
                        *[c.alias(name) for name, c in cols.items()],
                        F.when(F.weekday(ts) >= 5, 1).otherwise(0).alias("is_weekend"),
                        F.date_format(ts, "EEEE").alias("day_name"))


def day_part_counts(clean: DataFrame) -> DataFrame:
    h = F.hour("occurred_at")
    long = clean.select(_long([
        F.struct(F.lit(s).alias("scheme"), day_part(h, s).alias("day_part"))
        for s in DAY_PART_SCHEMES]).alias("r")).select("r.*")
    return long.groupBy("scheme", "day_part").agg(F.count(F.lit(1)).alias("n"))


def hour_distribution(clean: DataFrame) -> DataFrame:
    return (clean.groupBy(F.hour("occurred_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n")))


def weekday_spine(spark) -> DataFrame:
    """The seven weekdays, Monday = 0, with their names (a fixed dimension)."""
    return spark.createDataFrame(list(enumerate(DAY_NAMES)), "day_of_week int, day_name string")


def weekday_distribution(clean: DataFrame) -> DataFrame:
    counts = clean.groupBy(F.weekday("occurred_at").alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("n"))
    return (weekday_spine(clean.sparkSession).join(counts, "day_of_week", "left")
            .select("day_of_week", "day_name", F.coalesce("n", F.lit(0)).alias("n")))


def modal_values(clean: DataFrame) -> DataFrame:
    """Most frequent year and month (separately); ties to the smallest value."""
    return clean.agg(F.mode(F.year("occurred_at"), True).cast("int").alias("year"),
                     F.mode(F.month("occurred_at"), True).cast("int").alias("month"))


def non_numeric_codes(clean: DataFrame, k: int = 10) -> DataFrame:
    """Codes that stop the offence code from becoming numeric (first k in binary order)."""
    code = F.col("offence_code")
    blocking = (clean.where(code.isNotNull() & ~is_numeric_text(code))
                .groupBy("offence_code").agg(F.count(F.lit(1)).alias("n")))
    n_blocking = blocking.agg(F.count(F.lit(1))).scalar()
    listed = (blocking.orderBy("offence_code").limit(k)
              .select("offence_code", "n", F.lit(False).alias("convertible")))
    all_numeric = (clean.sparkSession.range(1)
                   .select(F.lit(None).cast("string").alias("offence_code"),
                           F.lit(None).cast("bigint").alias("n"), F.lit(True).alias("convertible"))
                   .where(n_blocking == 0))
    return listed.unionByName(all_numeric)


def summary_statistics(clean: DataFrame, k: int = 10) -> DataFrame:
    """The five published distributions as (section, key, n)."""
    ts = F.col("occurred_at")
    long = clean.select(_long([
        F.struct(F.lit("location").alias("section"), F.col("location_id").cast("string").alias("key"),
                 F.col("location_id").cast("double").alias("num")),
        F.struct(F.lit("vehicle_type").alias("section"), F.col("vehicle_type").cast("string").alias("key"),
                 F.col("vehicle_type").cast("double").alias("num")),
        F.struct(F.lit("offence").alias("section"), F.col("offence_code").alias("key"),
                 F.lit(None).cast("double").alias("num")),
        F.struct(F.lit("hour").alias("section"), F.hour(ts).cast("string").alias("key"),
                 F.hour(ts).cast("double").alias("num")),
    ]).alias("r")).select("r.*").where(F.col("key").isNotNull())
    counts = cut_lineage(long.groupBy("section", "key", "num").agg(F.count(F.lit(1)).alias("n")))
    shortened = F.col("section").isin("location", "offence")
    w = Window.partitionBy("section").orderBy(F.col("n").desc(), F.col("num").asc_nulls_last(),
                                              F.col("key").asc())
    # A plain rank limit lets every task keep only its own k best before the shuffle.
    top = counts.where(shortened).withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")
    ranked = counts.where(~shortened).union(top)
    weekdays = weekday_distribution(clean).select(
        F.lit("weekday").alias("section"), F.col("day_name").alias("key"), "n")
    return ranked.select("section", "key", "n").unionByName(weekdays)
