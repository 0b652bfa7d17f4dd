"""Near-duplicate documents: a forest of MinHash tries finds candidates, full shingle sets decide.

Every distinct text gets a signature of MinHash values for each of several
trees.  Sorted by signature, the texts of a tree form a prefix trie: texts that
begin with the same values stand together on a branch.  Texts that share not
even the shortest prefix with another text have no partner and are left out.

Matching begins with whole signatures and shortens the prefix by one value a
round.  The links found so far tell how many more a shorter prefix would find:
a link of similarity s escapes all trees with a known probability.  Rounds end
once the expected share of missing links is within the target.

All texts of a branch are compared with each other on their full shingle sets.
A pair is compared where it meets first, so every link counts once, and of
branches with the same texts only the first is looked at.  Small branches are
spelled out as pairs.  Large ones, where thousands of texts resemble each other,
are dealt into blocks.  Each two blocks are compared as matrices in one task,
which returns a row per text, not per pair: its number of links and the group
it belongs to.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.llm.components import components
from roadsight.llm.shingles import mix, shingle_sets
from roadsight.llm.tables import documents, small_or_shuffled, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES, DEPTH = 32, 6
TARGET_RECALL = 0.9999999
#: Branches of more texts are compared in blocks.
LARGE_BRANCH = 32
#: Texts, and shingles of all its texts, that a block has on average at most.
BLOCK_TEXTS, BLOCK_SHINGLES = 1024, 2_000_000
#: Shingles that are compared in one matrix.
MATRIX_SHINGLES = 4096

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(0, 2**63, (TREES, DEPTH), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 2**63, (TREES, DEPTH), dtype=np.uint64)


def escapes(similarity: float | np.ndarray, prefix: int | np.ndarray) -> float | np.ndarray:
    """The probability that two texts of this similarity share no prefix of this length in any tree."""
    return (1 - similarity**prefix) ** TREES


def shortest_prefix(similarity: float, recall: float) -> int:
    """The length at which even a pair just at the threshold is found with the target recall; none shorter is needed."""
    return next((k for k in range(DEPTH, 1, -1) if escapes(similarity, k) <= 1 - recall), 1)


def recall_reached(n_links: float, unseen: float, similarity: float, prefix: int, recall: float) -> bool:
    """Whether prefixes of this length miss few enough links.

    ``unseen`` is the number of missing links that the found ones stand for. One
    more link, just at the threshold, is assumed, so that few links prove little.
    """
    return unseen + escapes(similarity, prefix) <= (1 - recall) * (n_links + 1)


def branches(shingles: np.ndarray, shortest: int, longest: int) -> np.ndarray:
    """The branches that a non-empty shingle set is on, as numbers: a row per prefix length, a column per tree."""
    factors, shifts = _FACTORS[:, :longest].ravel(), _SHIFTS[:, :longest].ravel()
    least = np.full(len(factors), 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 2048):
        block = shingles[at:at + 2048, None] * factors + shifts
        np.minimum(least, block.min(axis=0), out=least)
    joined, found = np.arange(TREES, dtype=np.uint64), []
    for values in least.reshape(TREES, longest).T:
        joined = mix(mix(joined) + values)
        found.append(joined.view(np.int64))
    return np.array(found[shortest - 1:])


def _sign(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, found = [], []
        for text, own in zip(batch.column(1), shingle_sets(batch.column(1), SHINGLE_WORDS), strict=True):
            if len(own):
                digests.append(xxhash.xxh3_128_digest(own.tobytes()))
                found.append(branches(own, shortest, shortest)[0])
            else:  # no words: only equal texts are copies
                digests.append(b"t" + xxhash.xxh3_128_digest(text.as_py()) if text.is_valid else None)
                found.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(digests, pa.binary()), pa.array(found, pa.list_(pa.int64()))],
            names=["doc_id", "digest", "branches"])


def _full_signatures(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch.column(1), SHINGLE_WORDS))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([branches(s, shortest, DEPTH).tolist() for s in sets], pa.list_(pa.list_(pa.int64()))),
             pa.array([s.tobytes() for s in sets], pa.binary()), pa.array([len(s) for s in sets], pa.int64())],
            names=["node", "branches", "shingles", "n_shingles"])


def _texts_with_company(plain: DataFrame, copies: DataFrame, shortest: int) -> DataFrame:
    """``node, branches, shingles, n_shingles`` of the texts that share their shortest prefix with another in some tree."""
    single = copies.where("branches is not null").select("node", F.explode("branches").alias("branch"))
    shared = stored(single.groupBy("branch").agg(F.count("*").alias("n")).where("n > 1").select("branch"), "shared_prefixes")
    wanted = stored(single.join(small_or_shuffled(shared), "branch", "left_semi").select(F.col("node").alias("doc_id")).distinct(), "wanted")
    found = plain.join(small_or_shuffled(wanted), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return stored(found.mapInArrow(lambda batches: _full_signatures(batches, shortest),
                                   "node long, branches array<array<long>>, shingles binary, n_shingles long"), "signatures")


def _forest(texts: DataFrame) -> DataFrame:
    """``tree, path, node, n_shingles``: every tree's texts in the order of their signatures.

    ``path`` names a text's branches from the shortest prefix to the whole
    signature. Texts of one branch stand together, so counting a branch's texts
    sends few rows.
    """
    trees = texts.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))).select(
        "tree", F.transform("branches", lambda length: F.get(length, F.col("tree"))).alias("path"), "node", "n_shingles")
    return stored(trees.repartition(F.get("path", F.lit(0))).sortWithinPartitions("tree", "path"), "forest")


def _new_branches(forest: DataFrame, level: int, known: DataFrame | None) -> DataFrame:
    """The branches of one prefix length that hold several texts, and not the same ones as a branch seen before."""
    same = ["members", "n", "size"]
    found = forest.groupBy(F.get("path", F.lit(level)).alias("branch")).agg(
        F.min("tree").alias("tree"), F.count("*").alias("n"), F.sum("n_shingles").alias("size"),
        F.bit_xor(F.xxhash64("node")).alias("members")).where("n > 1")
    first = found.groupBy(same).agg(F.min_by(F.struct("branch", "tree"), "tree").alias("at"))
    if known is not None:
        first = first.join(known.select(same), same, "left_anti")
    return stored(first.select(*same, "at.*"), "branches")


def _pairs(members: DataFrame) -> DataFrame:
    """``a, b, tree`` with a < b: the pairs of all small branches, each once, with the first tree where they meet."""
    small = members.where(F.col("n") <= LARGE_BRANCH)
    one, two = small.select("branch", "tree", F.col("node").alias("a")), small.select("branch", F.col("node").alias("b"))
    return one.join(two, "branch").where("a < b").groupBy("a", "b").agg(F.min("tree").alias("tree"))


def _unseen(similarities: np.ndarray, shortest: int) -> np.ndarray:
    """How many links that each prefix length misses a found link of this similarity stands for."""
    missed = escapes(similarities[:, None], np.arange(shortest, DEPTH + 1))
    return missed / (1 - missed)


def _common(sets: list[np.ndarray], one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """How many shingles each set of ``one`` has in common with each of ``two`` (masks); 0 for other pairs."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, begin, column, times = np.unique(np.concatenate(sets), return_index=True, return_inverse=True, return_counts=True)
    # Columns in the order of the first text that has them: a matrix then holds few other texts.
    repeated = np.flatnonzero(times > 1)
    place = np.full(len(times), -1)
    place[repeated[np.argsort(begin[repeated])]] = np.arange(len(repeated))
    at = place[column]
    order = np.argsort(at, kind="stable")
    at, owner = at[order], owner[order]
    common = np.zeros((len(sets), len(sets)))
    for low in range(0, len(repeated), MATRIX_SHINGLES):
        part = slice(*np.searchsorted(at, (low, low + MATRIX_SHINGLES)))
        rows, row = np.unique(owner[part], return_inverse=True)
        has = np.zeros((len(rows), MATRIX_SHINGLES), np.float32)
        has[row, at[part] - low] = 1
        common[np.ix_(rows[one[rows]], rows[two[rows]])] += has[one[rows]] @ has[two[rows]].T
    return common


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest number that each of ``n`` numbers is connected with by the links ``a, b``."""
    root = np.arange(n)
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
    return root


def _first_meetings(one: np.ndarray, two: np.ndarray, tree: int) -> np.ndarray:
    """Which texts of ``one`` meet which of ``two`` in this tree first: in no longer prefix, and in no earlier tree.

    Both hold branches by text, prefix length (this one and, if any, the next longer one) and tree.
    """
    new = np.ones((len(one), len(two)), bool)
    earlier = [(0, t) for t in range(tree)] + [(1, t) for t in range(TREES) if one.shape[1] > 1]
    for at in earlier:
        new &= one[:, None, at[0], at[1]] != two[None, :, at[0], at[1]]
    return new


def _compare_blocks(cell: pa.Table, similarity: float, shortest: int) -> pa.Table:
    """``node, root, n_links, unseen`` for the linked texts of two blocks of one branch, or of a block with itself."""
    tree, first, second = (cell[name][0].as_py() for name in ("tree", "first", "second"))
    nodes, block = cell["node"].to_numpy(), cell["block"].to_numpy()
    trees = cell["branches"].combine_chunks().flatten().flatten().to_numpy().reshape(len(nodes), -1, TREES)
    one, two = np.flatnonzero(block == first), np.flatnonzero(block == second)
    new = np.zeros((len(nodes), len(nodes)), bool)
    new[np.ix_(one, two)] = _first_meetings(trees[one], trees[two], tree)
    if first == second:
        new = np.triu(new, 1)
    left, right = new.any(axis=1), new.any(axis=0)
    used = np.flatnonzero(left | right)
    nodes, new, left, right = nodes[used], new[np.ix_(used, used)], left[used], right[used]
    sets = [np.frombuffer(cell["shingles"][int(i)].as_buffer(), np.uint64) for i in used]
    if not sets:
        return pa.table({"node": nodes, "root": nodes, "n_links": nodes, "unseen": pa.array([], pa.list_(pa.float64()))})
    sizes = np.array([len(s) for s in sets])
    shared = _common(sets, left, right)
    either = sizes[:, None] + sizes - shared
    a, b = np.nonzero(new & (shared > 0) & (shared >= similarity * either))
    links = np.bincount(np.concatenate([a, b]), minlength=len(nodes))
    unseen = np.zeros((len(nodes), DEPTH + 1 - shortest))
    np.add.at(unseen, a, _unseen(shared[a, b] / either[a, b], shortest))
    linked = links > 0
    return pa.table({"node": nodes[linked], "root": nodes[_roots(len(nodes), a, b)][linked], "n_links": links[linked],
                     "unseen": pa.array(unseen[linked].tolist(), pa.list_(pa.float64()))})


def _large_branches(members: DataFrame, texts: DataFrame, similarity: float, shortest: int) -> DataFrame:
    """``node, root, n_links, unseen``: links that texts have in parts of large branches; texts with one root belong together."""
    n_blocks = F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("size") / BLOCK_SHINGLES))
    placed = members.where(F.col("n") > LARGE_BRANCH).withColumn("n_blocks", n_blocks).withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("n_blocks")))
    cells = placed.join(texts, "node").withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1))).select(
        "branch", "tree", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "block", "node", "branches", "shingles")
    return cells.groupBy("branch", "first", "second").applyInArrow(
        lambda cell: _compare_blocks(cell, similarity, shortest), "node long, root long, n_links long, unseen array<double>")


def _similar(batches: Iterator[pa.RecordBatch], similarity: float, shortest: int) -> Iterator[pa.RecordBatch]:
    """The similar ones of pairs ``a, b, tree`` with their branches and shingles, unless they meet elsewhere first."""
    for batch in batches:
        one, two = (batch.column(i).flatten().flatten().to_numpy().reshape(len(batch), -1, TREES) for i in (3, 4))
        same = one == two
        new = same[:, 0].argmax(axis=1) == batch.column(2).to_numpy()
        if one.shape[1] > 1:
            new &= ~same[:, 1].any(axis=1)
        keep, found = np.zeros(len(batch), bool), []
        for i in np.flatnonzero(new).tolist():
            x, y = (np.frombuffer(batch.column(k)[i].as_buffer(), np.uint64) for k in (5, 6))
            if min(len(x), len(y)) < similarity * max(len(x), len(y)):
                continue
            both = np.concatenate([x, y])
            both.sort(kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            if shared and shared >= similarity * (len(both) - shared):
                keep[i] = True
                found.append(shared / (len(both) - shared))
        unseen = _unseen(np.array(found, float), shortest)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).filter(pa.array(keep)), batch.column(1).filter(pa.array(keep)), pa.array(unseen.tolist(), pa.list_(pa.float64()))],
            names=["a", "b", "unseen"])


def _links(texts: DataFrame, similarity: float, recall: float, shortest: int) -> tuple[DataFrame, DataFrame]:
    """Links as pairs ``a, b`` of texts, and those of large branches as ``node, root, n_links``."""
    forest = _forest(texts)
    known, met, pairs, blocks = None, None, [], []
    n_links, unseen = 0.0, np.zeros(DEPTH + 1 - shortest)
    for level in reversed(range(DEPTH + 1 - shortest)):
        new = _new_branches(forest, level, known)
        known = new if known is None else known.union(new)
        members = stored(forest.select(F.get("path", F.lit(level)).alias("branch"), "node").join(small_or_shuffled(new), "branch"), "branch_members")
        candidates = _pairs(members)
        candidates = stored(candidates if met is None else candidates.join(met, ["a", "b"], "left_anti"), "candidates")
        met = candidates.select("a", "b") if met is None else met.union(candidates.select("a", "b"))
        needed = stored(candidates.select(F.explode(F.array("a", "b")).alias("node")).union(
            members.where(F.col("n") > LARGE_BRANCH).select("node")).distinct(), "texts_that_meet")
        met_now = texts.join(small_or_shuffled(needed), "node", "left_semi").select(
            "node", F.slice("branches", level + 1, 2).alias("branches"), "shingles")
        full = candidates.join(met_now.select(F.col("node").alias("a"), F.col("branches").alias("p"), F.col("shingles").alias("x")), "a").join(
            met_now.select(F.col("node").alias("b"), F.col("branches").alias("q"), F.col("shingles").alias("y")), "b")
        pairs.append(stored(full.select("a", "b", "tree", "p", "q", "x", "y").mapInArrow(
            lambda batches: _similar(batches, similarity, shortest), "a long, b long, unseen array<double>"), "links"))
        blocks.append(stored(_large_branches(members, met_now, similarity, shortest), "block_links"))
        found = pairs[-1].select(F.lit(1.0).alias("n"), "unseen").union(blocks[-1].select(F.col("n_links") / 2, "unseen"))
        n, *missing = found.agg(F.sum("n"), *(F.sum(F.get("unseen", F.lit(i))) for i in range(len(unseen)))).first()
        n_links, unseen = n_links + (n or 0), unseen + [m or 0 for m in missing]
        if recall_reached(n_links, unseen[level], similarity, shortest + level, recall):
            break
    return (reduce(DataFrame.union, pairs).select("a", "b"), reduce(DataFrame.union, blocks).select("node", "root", "n_links"))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = TARGET_RECALL) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of ``similarity`` or more.

    Returns one row per input row: ``doc_id``, ``class_id`` (the smallest
    doc_id of its group), ``n_copies`` (rows with the same shingles, itself
    included) and ``n_links`` (how many different texts are similar to its own).
    Groups are connected components: copies and links both connect. Of all
    links, at least the share ``recall`` is expected to be found.

    Words are compared without punctuation and ASCII case. A text with fewer
    than five words is one shingle; texts without words are grouped only if
    equal; a null text is a group of its own. Repeated rows are copies of each
    other. An empty table gives an empty result.
    """
    shortest = shortest_prefix(similarity, recall)
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(plain.mapInArrow(lambda batches: _sign(batches, shortest),
                                     "doc_id long, digest binary, branches array<long>"), "prefixes")
    copies = stored(signed.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("n_copies"), F.first("branches").alias("branches")), "texts")
    links, blocks = _links(_texts_with_company(plain, copies, shortest), similarity, recall, shortest)

    ends = links.select(F.explode(F.array("a", "b")).alias("node"), F.lit(1).cast("long").alias("n_links"))
    degree = ends.union(blocks.select("node", "n_links")).groupBy("node").agg(F.sum("n_links").alias("n_links"))
    joined = links.union(blocks.select("root", "node"))
    texts = copies.drop("branches").join(components(joined), "node", "left").join(degree, "node", "left").select(
        "digest", F.coalesce("root", "node").alias("class_id"), "n_copies", F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return signed.select("doc_id", "digest").join(texts, "digest", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep, of each group of near duplicates, the document with the smallest doc_id, unchanged."""
    extra = stored(near_duplicates(docs).where("doc_id != class_id").select("doc_id").distinct(), "extra_documents")
    return docs.join(small_or_shuffled(extra), "doc_id", "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every row of ``documents``."""
    return near_duplicates(documents(spark, tables_dir))
