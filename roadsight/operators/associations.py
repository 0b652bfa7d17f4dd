"""How strongly columns hang together, and how values spread within groups.

Both read grouped counts, never single incidents: contingency tables for pairs
of categories, sums per category for mixed pairs, and one count per distinct
value for quantiles.  A category that holds most rows is summed up before the
shuffle.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ratio(part: Column, whole: Column) -> Column:
    """The root of ``part / whole``, within [0, 1]; null if the divisor is 0."""
    return F.when(whole > 0, F.sqrt(F.least(F.lit(1.0), F.greatest(F.lit(0.0), part / whole))))


def _pearson(rows: DataFrame, numeric: list[str]) -> DataFrame:
    """Correlation coefficients of all pairs of numeric columns, from one pass."""
    pairs = list(combinations(numeric, 2))
    moments = {}
    for a, b in pairs:
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x, y = (F.when(both, F.col(c).cast("double")) for c in (a, b))
        moments[f"{a} {b}"] = F.struct(F.count(x).alias("n"), F.when((F.var_pop(x) > 0) & (F.var_pop(y) > 0), F.corr(x, y)).alias("value"))
    summed = rows.agg(*(m.alias(name) for name, m in moments.items()))
    return summed.select(F.inline(F.array(*(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.lit("pearson").alias("measure"),
                                                     F.col(f"`{a} {b}`.n"), F.col(f"`{a} {b}`.value")) for a, b in pairs))))


def _correlation_ratios(rows: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """How much of each number's variance the groups of a category explain."""
    entry = [F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.col(a).cast("double").alias("x"), F.col(b).cast("string").alias("category"))
             for a in numeric for b in categorical]
    long = rows.select(F.inline(F.array(*entry))).where("x is not null and category is not null")
    groups = long.groupBy("column_a", "column_b", "category").agg(F.count("*").alias("n"), F.sum("x").alias("s"), F.sum(F.col("x") * F.col("x")).alias("q"))
    n, s = F.sum("n"), F.sum("s")
    return groups.groupBy("column_a", "column_b").agg(n.alias("n"), _ratio(
        F.sum(F.col("s") * F.col("s") / F.col("n")) - s * s / n, F.sum("q") - s * s / n).alias("value")).select(
        "column_a", "column_b", F.lit("correlation_ratio").alias("measure"), "n", "value")


def _cramers_v(rows: DataFrame, categorical: list[str]) -> DataFrame:
    """Cramér's V of all pairs of categories, from their contingency tables."""
    entry = [F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.col(a).cast("string").alias("a"), F.col(b).cast("string").alias("b"))
             for a, b in combinations(categorical, 2)]
    pair = ["column_a", "column_b"]
    cells = rows.select(F.inline(F.array(*entry))).where("a is not null and b is not null").groupBy(*pair, "a", "b").agg(F.count("*").alias("n"))
    of_a, of_b = (cells.groupBy(*pair, c).agg(F.sum("n").alias(f"n_{c}")) for c in ("a", "b"))
    classes = of_a.groupBy(*pair).agg(F.count("*").alias("k_a")).join(of_b.groupBy(*pair).agg(F.count("*").alias("k_b")), pair)
    shares = cells.join(of_a, [*pair, "a"]).join(of_b, [*pair, "b"]).groupBy(*pair).agg(
        F.sum("n").alias("n"), F.sum(F.col("n") / F.col("n_a") * F.col("n") / F.col("n_b")).alias("share"))
    return shares.join(classes, pair).select(
        *pair, F.lit("cramers_v").alias("measure"), "n", _ratio(F.col("share") - 1, (F.least("k_a", "k_b") - 1).cast("double")).alias("value"))


def associations(rows: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """One row per pair of columns, in the order given: ``column_a, column_b, measure, n, value``.

    ``measure`` is ``pearson``, ``correlation_ratio`` or ``cramers_v``. Only rows
    with both values count (``n``). ``value`` is null where a column is constant,
    and for pairs without rows. Mixed pairs have the numeric column first.
    """
    found = _pearson(rows, numeric).union(_correlation_ratios(rows, numeric, categorical)).union(_cramers_v(rows, categorical))
    names = [*numeric, *categorical]
    pairs = rows.sparkSession.createDataFrame([(a, b, "pearson" if b in numeric else "correlation_ratio" if a in numeric else "cramers_v")
                                               for a, b in combinations(names, 2)], "column_a string, column_b string, measure string")
    return pairs.join(found.drop("measure"), ["column_a", "column_b"], "left").select(
        "column_a", "column_b", "measure", F.coalesce("n", F.lit(0)).alias("n"), "value")


def box_plots(values: DataFrame, keys: list[str]) -> DataFrame:
    """Box-plot figures of the whole number ``value`` per group: quartiles, whiskers and outliers.

    ``values`` has ``keys``, ``value`` and ``n``, how often the value occurs.
    Quartiles are interpolated linearly. Whiskers end at the outermost values
    within one and a half interquartile ranges of the box; ``outliers`` lists the
    distinct values beyond. A group's distinct values must fit into one row.
    """
    upto = Window.partitionBy(*keys).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    counted = values.groupBy(*keys, "value").agg(F.sum("n").alias("n")).withColumn("upto", F.sum("n").over(upto))
    groups = counted.groupBy(*keys).agg(F.sum("n").alias("n"), F.sort_array(F.collect_list(F.struct("value", "n", "upto"))).alias("all"))

    def ranked(rank: Column) -> Column:
        return F.filter("all", lambda x: x["upto"] > rank)[0]["value"]

    def quantile(q: float) -> Column:
        position = q * (F.col("n") - 1)
        low = ranked(F.floor(position))
        return (low + (position - F.floor(position)) * (ranked(F.ceil(position)) - low)).cast("double")

    boxes = groups.withColumns({"q1": quantile(0.25), "median": quantile(0.5), "q3": quantile(0.75)}).withColumn("reach", 1.5 * (F.col("q3") - F.col("q1")))

    def within(x: Column) -> Column:
        return x["value"].between(F.col("q1") - F.col("reach"), F.col("q3") + F.col("reach"))

    inside, outside = F.filter("all", within), F.filter("all", lambda x: ~within(x))
    return boxes.select(
        *keys, "n", "q1", "median", "q3", inside[0]["value"].cast("bigint").alias("lower_whisker"), F.element_at(inside, -1)["value"].cast("bigint").alias("upper_whisker"),
        F.aggregate(outside, F.lit(0).cast("bigint"), lambda total, x: total + x["n"]).alias("n_outliers"),
        F.transform(outside, lambda x: x["value"].cast("bigint")).alias("outliers"))
