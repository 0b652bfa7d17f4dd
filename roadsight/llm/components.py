"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsight.llm.tables import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select("b", "a"))


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Hook each node's neighbours onto its smallest neighbour.

    ``larger`` moves the neighbours above the node, otherwise those below it
    and the node itself. Minima are pre-aggregated per task, so a node with
    very many links does not gather them.
    """
    near = _both_ways(links) if larger else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    moved = near.join(least, "a")
    if larger:
        moved = moved.where("b > a").select("b", "root")
    else:
        moved = moved.select("b", "root").union(least.select("a", "root"))
    return moved.toDF("a", "b").where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, root``: each linked node with the smallest node of its component.

    ``links`` has two integer columns. Alternates large-star and small-star
    steps; each halves the depth of the trees at least. Nodes that no link
    names are not returned.
    """
    links = stored(links.toDF("a", "b").where("a != b").distinct(), "components")
    state = None
    while True:
        links = stored(_star(_star(links, larger=True), larger=False), "components")
        new = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if new == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b"), F.col("b")).distinct())
        state = new
