"""A Merkle manifest of a document table: one root hash, and a proof for every row.

Each row's leaf is a hash of its fields.  The leaves of a source form a tree in
order of doc_id, and the trees' roots form another one.  Whoever knows the root
can check any single row by its siblings' hashes.

Leaves are dealt into aligned cells, of 256 leaves by default.  A cell hashes its own subtree,
then the cells swap subtree roots round by round: in each round, the up to
``FANOUT`` cells at the same place of neighbouring subtrees meet, and each of
them hashes their common parent.  So every cell climbs to the root by itself and
has all siblings on its way; nothing is handed down again.  A round moves one
small row per cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadsight.llm.tables import let, small_or_shuffled, stored

FANOUT = 16
#: Levels that a cell hashes by itself.
CELL_LEVELS = 2
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Sources whose proofs may be broadcast, at about a kilobyte each.
BROADCAST_SOURCES = 10_000

_STEPS = "array<struct<before: string, after: string>>"


def leaf_hash(**changed: Column) -> Column:
    """The hash of a row's fields, each with its length in bytes; ``changed`` replaces some of them."""
    def part(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, FIELDS)), 256)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Number the rows of each ``tree`` in order (``at``, from 0) and count them (``size``).

    Rows are sorted in ranges, and only the ranges' counts are summed up, so a
    large tree is spread over many tasks.
    """
    ranges = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("line", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id()), "ranges")
    parts = ranges.groupBy("tree", "part").agg(F.min("line").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = stored(parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size")), "range_offsets")
    return ranges.join(small_or_shuffled(offsets), ["tree", "part"]).withColumn("at", F.col("line") + F.col("shift")).drop("line", "part", "shift")


def _parents(nodes: Column) -> Column:
    """The hashes of each ``FANOUT`` neighbouring nodes; the last run may be shorter."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int")),
                       lambda i: F.sha2(F.array_join(F.slice(nodes, i * FANOUT + 1, FANOUT), ""), 256))


def _cell_root(nodes: Column, size: Column, levels: int) -> Column:
    """The root of a cell's subtree; a tree of ``size`` leaves ends at the level where one node remains."""
    for level in range(levels):
        several = size > FANOUT**level
        nodes = let(nodes, lambda x: F.when(several, _parents(x)).otherwise(x))
    return F.element_at(nodes, 1)


def _swap(nodes: DataFrame, width: int) -> DataFrame:
    """One round: units at the same place of up to ``FANOUT`` subtrees of ``width`` units meet and hash their parent.

    The last subtree may have fewer units; these then also stand in at the
    places that it lacks.
    """
    subtree = F.floor(F.col("at") / width)
    place = F.col("at") % width
    own_units = F.least(F.lit(width), F.col("size") - subtree * width)
    places = F.when(subtree % FANOUT == 0, F.array(place)).otherwise(F.sequence(place, F.lit(width - 1).cast("long"), own_units))
    sent = nodes.withColumn("place", F.explode(places)).select(
        "tree", F.floor(subtree / FANOUT).alias("parent"), "place",
        F.struct((subtree % FANOUT).alias("nth"), "node", F.when(F.col("place") == place, F.struct("at", "size", "steps")).alias("unit")).alias("sent"))
    met = sent.groupBy("tree", "parent", "place").agg(F.sort_array(F.collect_list("sent")).alias("met"))
    both = met.select("tree", "met", F.posexplode("met").alias("i", "own")).where("own.unit is not null")
    hashes = F.col("met.node")
    step = F.struct(F.array_join(F.slice(hashes, F.lit(1), F.col("i")), "").alias("before"),
                    F.array_join(F.slice(hashes, F.col("i") + 2, F.lit(FANOUT)), "").alias("after"))
    several = F.col("own.unit.size") > width
    return both.select("tree", "own.unit.at", "own.unit.size",
                       F.when(several, F.sha2(F.array_join(hashes, ""), 256)).otherwise(F.col("own.node")).alias("node"),
                       F.when(several, F.concat("own.unit.steps", F.array(step))).otherwise(F.col("own.unit.steps")).alias("steps"))


def climb(nodes: DataFrame) -> DataFrame:
    """From units with ``tree, at, size, node`` to the root of each tree.

    In the result ``node`` is the root, and ``steps`` holds, level by level, the
    siblings' hashes before and after the unit's own.
    """
    most = nodes.agg(F.max("size")).first()[0] or 0
    nodes, width = nodes.withColumn("steps", F.array().cast(_STEPS)), 1
    while width < most:
        nodes, width = stored(_swap(nodes, width), "subtree_roots"), width * FANOUT
    return nodes


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def folded(leaf: str, steps: list[tuple[str, str]]) -> str:
    """The root that follows from a leaf and the siblings on its way."""
    for before, after in steps:
        leaf = _hash(before + leaf + after)
    return leaf


def _cell_steps(nodes: list[str], size: int, levels: int) -> list[list[tuple[str, str]]]:
    """For each leaf of a cell, the siblings within the cell."""
    steps: list[list[tuple[str, str]]] = [[] for _ in nodes]
    for level in range(levels):
        width = FANOUT**level
        if size <= width:
            break
        for i, own in enumerate(steps):
            at = i // width
            run = at - at % FANOUT
            own.append(("".join(nodes[run:at]), "".join(nodes[at + 1:run + FANOUT])))
        nodes = [_hash("".join(nodes[i:i + FANOUT])) for i in range(0, len(nodes), FANOUT)]
    return steps


def _prove(batches: Iterator[pa.RecordBatch], levels: int) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    for batch in batches:
        for cell in (row for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            upper, rows = [(s["before"], s["after"]) for s in cell["steps"]], []
            for entry, own in zip(cell["rows"], _cell_steps([r["leaf"] for r in cell["rows"]], cell["size"], levels), strict=True):
                steps = own + upper
                root = folded(entry["received"] or entry["leaf"], steps)
                rows.append((entry["doc_id"], entry["leaf"], cell["subroot"], cell["root"], _hash("".join(a + b for a, b in steps)),
                             root, root == cell["root"]))
            kinds = [pa.int64(), *[pa.string()] * 5, pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)


def manifest(docs: DataFrame, received: Column | None = None, cell_levels: int = CELL_LEVELS) -> DataFrame:
    """The manifest of ``docs``, and whether every row is still what it says.

    Returns per row ``doc_id``, ``leaf`` (its hash), ``subroot`` (of its source),
    ``root``, ``proof_sha256`` (a hash of all siblings on the way to the root),
    ``folded_root`` (what follows from the row as received) and ``verified``
    (whether that is the root). ``received`` is the leaf hash of the row as it
    arrived; where it is null, and by default, the row itself is taken. A cell has
    ``16**cell_levels`` leaves.

    Nulls are hashed as such. Rows without a source form a tree of their own,
    the first one; rows without a doc_id come first in theirs. Rows that share a
    doc_id are all in the tree, in the order of their hashes. A lone leaf is its
    source's root. An empty table gives an empty result. Columns other than
    ``FIELDS`` are not covered.
    """
    leaves = stored(docs.select(
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
        leaf_hash().alias("leaf"), (F.lit(None) if received is None else received).cast("string").alias("received")), "leaves")
    cell = FANOUT**cell_levels
    rows = F.transform(F.sort_array(F.collect_list(F.struct("at", "doc_id", "leaf", "received"))), lambda r: r.dropFields("at"))
    cells = _numbered(leaves, "doc_id", "leaf").groupBy("tree", F.floor(F.col("at") / cell).alias("at")).agg(F.first("size").alias("size"), rows.alias("rows"))
    cells = stored(cells.withColumn("node", _cell_root(F.col("rows.leaf"), F.col("size"), cell_levels)), "cells")
    trees = climb(cells.select("tree", "at", (F.floor((F.col("size") - 1) / cell) + 1).alias("size"), "node"))
    top = _numbered(trees.where("at = 0").select(F.lit("").alias("tree"), F.col("tree").alias("source"), "node"), "source")
    top = stored(climb_sources(top), "source_proofs")
    upper = trees.join(small_or_shuffled(top, BROADCAST_SOURCES), "tree").select(
        "tree", "at", F.col("node").alias("subroot"), "root", F.concat("steps", "top_steps").alias("steps"))
    return cells.drop("node").join(upper, ["tree", "at"]).select("rows", "size", "subroot", "root", "steps").mapInArrow(
        lambda batches: _prove(batches, cell_levels), "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")


def climb_sources(top: DataFrame) -> DataFrame:
    """``tree, root, top_steps`` for each source, from the numbered roots of all sources."""
    places = top.select(F.col("source"), "at")
    return climb(top.drop("source")).join(places, "at").select(
        F.col("source").alias("tree"), F.col("node").alias("root"), F.col("steps").alias("top_steps"))
