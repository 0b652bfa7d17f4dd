"""Ranked lexical search with bit-sliced Bloom signatures.

Every document gets a Bloom filter of its terms, and of each term that occurs
often, once more for every level of ``LEVELS`` that its count reaches.  The
filters of a block of documents are stored by bit: one bitmap over the documents
for each position.  The documents that may hold a term are the intersection of a
few bitmaps, never too few.  So a block's bitmaps, weighted and summed up over a
query's terms, bound each document's score from above.

A search scores the documents with the highest bounds exactly.  Their ten best
scores are a bar, and every other document whose bound reaches it is scored
exactly too.  All others are proven not to be among the best ten.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadsight.llm.shingles import mix, word_lists
from roadsight.llm.tables import documents, small_or_shuffled, stored

BEST = 10
#: Counts of a term that are told apart in the signatures.
LEVELS = (1, 2, 3, 4, 6, 10)
#: Bits set per key, and bits of a signature per key at least (up to twice as many).
PROBES, BITS_PER_KEY = 5, 8
#: Documents of a block, and bits of all its signatures, at most (one document may have more).
BLOCK_DOCUMENTS, BLOCK_BITS = 1024, 1 << 25
#: Queries that are searched together; more are dealt into groups, each of which reads the documents anew.
GROUP_QUERIES = 5000

_SEEDS = np.random.default_rng(21).integers(1, 2**63, max(PROBES, len(LEVELS)), dtype=np.uint64)


@dataclass
class Queries:
    """Queries with the hashes of their distinct terms (ascending), and the corpus counts that weigh them."""

    ids: list[int]
    terms: np.ndarray
    #: Per query, which of ``terms`` it has, repeats included.
    places: list[np.ndarray]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    documents: int = 0
    length: int = 0

    @classmethod
    def of(cls, items: list[tuple[int, str]]) -> Queries:
        own = [w.copy() for w in word_lists(pa.array([text for _, text in items], pa.string()))]
        terms = np.unique(np.concatenate(own)) if own else np.zeros(0, np.uint64)
        return cls([i for i, _ in items], terms, [np.searchsorted(terms, w) for w in own])

    def weigh(self, documents_with_terms: int, length: int, frequencies: np.ndarray) -> None:
        self.documents, self.length = documents_with_terms, length
        self.weights = np.array([math.floor(1000 * math.log((2 * documents_with_terms + 2) / (2 * int(n) + 1))) for n in frequencies], np.int64)

    def gains(self, places: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What a term that occurs ``counts`` times in a document of ``lengths`` terms adds to its score."""
        damping = 25 + 75 * lengths * self.documents // max(1, self.length)
        return self.weights[places] * (1_000_000_000 * counts // (1000 * counts + 8 * damping))


def _signatures(keys: list[np.ndarray], bits: int) -> bytes:
    """Bitmaps over the documents, one per position of their Bloom filters."""
    owner = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
    joined = np.concatenate(keys)
    table = np.zeros((bits, len(keys)), bool)
    for seed in _SEEDS[:PROBES]:
        table[mix(joined ^ seed) & np.uint64(bits - 1), owner] = True
    return np.packbits(table, axis=1).tobytes()


def _index(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Blocks of documents with signatures of equal size; the last row counts the task's documents for each of ``terms``."""
    held: dict[int, list[tuple[int, int, np.ndarray]]] = {}
    frequencies, with_terms, length = np.zeros(len(terms), np.int64), 0, 0

    def row(ids: list[int], lengths: list[int], bits: int, bitmaps: bytes, counts: np.ndarray | None = None) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([ids], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64())), pa.array([bits], pa.int64()), pa.array([bitmaps], pa.binary()),
             pa.array([counts], pa.list_(pa.int64())), pa.array([with_terms], pa.int64()), pa.array([length], pa.int64())],
            names=["doc_ids", "lengths", "bits", "bitmaps", "frequencies", "n_documents", "n_terms"])

    for batch in batches:
        for doc_id, words in zip(batch.column(0).to_pylist(), word_lists(batch.column(1)), strict=True):
            if not len(words):
                continue
            own, counts = np.unique(words, return_counts=True)
            with_terms, length = with_terms + 1, length + len(words)
            if len(terms):
                at = np.minimum(np.searchsorted(terms, own), len(terms) - 1)
                frequencies[at[terms[at] == own]] += 1
            keys = np.concatenate([own[counts >= level] + seed for level, seed in zip(LEVELS, _SEEDS, strict=False)])
            bits = 1 << math.ceil(math.log2(BITS_PER_KEY * len(keys)))
            block = held.setdefault(bits, [])
            block.append((doc_id, len(words), keys))
            if len(block) >= BLOCK_DOCUMENTS or len(block) * bits >= BLOCK_BITS:
                ids, lengths, signed = zip(*held.pop(bits), strict=True)
                yield row(ids, lengths, bits, _signatures(signed, bits))
    for bits, block in held.items():
        ids, lengths, signed = zip(*block, strict=True)
        yield row(ids, lengths, bits, _signatures(signed, bits))
    yield row([], [], 0, b"", frequencies)


def _bounds(queries: Queries, block: dict) -> np.ndarray:
    """For each query and document of a block, a number that its score can't exceed."""
    lengths, bits = np.array(block["lengths"], np.int64), block["bits"]
    slices = np.frombuffer(block["bitmaps"], np.uint8).reshape(bits, -1)
    reached, gone = np.zeros((len(queries.terms), len(lengths)), np.int8), None
    for seed in _SEEDS[:len(LEVELS)]:
        keys = queries.terms + seed
        has = np.bitwise_and.reduce([slices[mix(keys ^ probe) & np.uint64(bits - 1)] for probe in _SEEDS[:PROBES]])
        gone = has if gone is None else gone & has
        reached += np.unpackbits(gone, axis=1, count=len(lengths)).view(np.int8)
    place, at = np.nonzero(reached)
    level = reached[place, at]
    counts = np.where(level == len(LEVELS), lengths[at], np.array([*LEVELS[1:], 0])[level - 1] - 1)
    gains = np.zeros(reached.shape, np.int64)
    gains[place, at] = queries.gains(place, counts, lengths[at])
    return np.stack([gains[own].sum(axis=0) for own in queries.places])


def _best(rows: list[np.ndarray], keep: int) -> np.ndarray:
    """Of (score, doc_id) pairs the best: high scores first, then small doc_ids."""
    pairs = np.concatenate(rows, axis=1)
    return pairs[:, np.lexsort((pairs[1], -pairs[0]))[:keep]]


def _answers(queries: Queries, best: dict[int, np.ndarray]) -> pa.RecordBatch:
    rows = [(queries.ids[q], int(doc), int(score)) for q, pairs in best.items() for score, doc in pairs.T]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], names=["item_id", "doc_id", "score"])


def _highest_bounds(batches: Iterator[pa.RecordBatch], queries: Queries) -> Iterator[pa.RecordBatch]:
    """Each task's documents with the highest bounds for each query."""
    best: dict[int, np.ndarray] = {}
    for batch in batches:
        for block in (row for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            ids = np.array(block["doc_ids"], np.int64)
            for q, bounds in enumerate(_bounds(queries, block)):
                found = np.flatnonzero(bounds > 0)
                best[q] = _best([best.get(q, np.zeros((2, 0), np.int64)), np.stack([bounds[found], ids[found]])], BEST)
    yield _answers(queries, best)


def _not_excluded(batches: Iterator[pa.RecordBatch], queries: Queries, bars: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Documents whose bound for some query reaches its bar: a score, and the doc_id up to which an equal score still counts."""
    for batch in batches:
        for block in (row for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            ids, bounds = np.array(block["doc_ids"], np.int64), _bounds(queries, block)
            reach = (bounds > bars[:, :1]) | (bounds == bars[:, :1]) & (bounds > 0) & (ids <= bars[:, 1:])
            yield pa.RecordBatch.from_arrays([pa.array(ids[reach.any(axis=0)])], names=["doc_id"])


def _score(batches: Iterator[pa.RecordBatch], queries: Queries) -> Iterator[pa.RecordBatch]:
    """Each task's best documents for each query, by their exact scores."""
    order = np.argsort(np.concatenate(queries.places), kind="stable")
    asked = np.repeat(np.arange(len(queries.ids)), [len(p) for p in queries.places])[order]
    starts = np.searchsorted(np.concatenate(queries.places)[order], np.arange(len(queries.terms) + 1))
    best: dict[int, np.ndarray] = {}
    for batch in batches:
        found: dict[int, list[tuple[int, int]]] = {}
        for doc_id, words in zip(batch.column(0).to_pylist(), word_lists(batch.column(1)), strict=True):
            own, counts = np.unique(words, return_counts=True)
            at = np.minimum(np.searchsorted(queries.terms, own), len(queries.terms) - 1)
            known = queries.terms[at] == own
            place = at[known]
            gains = queries.gains(place, counts[known], np.int64(len(words)))
            scores = np.zeros(len(queries.ids), np.int64)
            for p, gain in zip(place, gains, strict=True):
                np.add.at(scores, asked[starts[p]:starts[p + 1]], gain)
            for q in np.flatnonzero(scores):
                found.setdefault(int(q), []).append((int(scores[q]), doc_id))
        for q, pairs in found.items():
            best[q] = _best([best.get(q, np.zeros((2, 0), np.int64)), np.array(pairs, np.int64).T], BEST)
    yield _answers(queries, best)


_ANSWERS = "item_id long, doc_id long, score long"


def _ranked(answers: DataFrame) -> DataFrame:
    """The best documents of each item, ranked."""
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST)


def _search(docs: DataFrame, queries: Queries) -> DataFrame:
    index = stored(docs.mapInArrow(
        lambda batches: _index(batches, queries.terms),
        "doc_ids array<long>, lengths array<long>, bits long, bitmaps binary, frequencies array<long>, n_documents long, n_terms long"), "signatures")
    counts = index.where("frequencies is not null")
    total = counts.agg(F.sum("n_documents"), F.sum("n_terms")).first()
    frequencies = np.zeros(len(queries.terms), np.int64)
    for row in counts.select(F.posexplode("frequencies").alias("at", "n")).where("n > 0").groupBy("at").agg(F.sum("n").alias("n")).toLocalIterator():
        frequencies[row["at"]] = row["n"]
    queries.weigh(total[0] or 0, total[1] or 0, frequencies)

    def scored(chosen: DataFrame) -> DataFrame:
        wanted = stored(chosen.select("doc_id").distinct(), "documents_to_score")
        return stored(_ranked(docs.join(small_or_shuffled(wanted), "doc_id", "left_semi").mapInArrow(lambda batches: _score(batches, queries), _ANSWERS)), "scores")

    blocks = index.where("bits > 0")
    first = scored(_ranked(blocks.mapInArrow(lambda batches: _highest_bounds(batches, queries), _ANSWERS)))
    bars, place = np.zeros((len(queries.ids), 2), np.int64), {q: i for i, q in enumerate(queries.ids)}
    bars[:, 1] = np.iinfo(np.int64).max
    for row in first.where(F.col("rank") == BEST).toLocalIterator():
        bars[place[row["item_id"]]] = row["score"], row["doc_id"]
    return scored(blocks.mapInArrow(lambda batches: _not_excluded(batches, queries, bars), "doc_id long"))


def search(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The ``BEST`` documents for each of ``items`` (``item_id, text``), by a BM25 score in whole numbers.

    Returns ``item_id, rank, doc_id, score``; fewer rows where fewer documents
    have a score above 0, and none for items that are null or have no term.
    Equal scores are ranked by doc_id.

    Terms are runs of ASCII letters, digits and non-ASCII characters, compared
    without ASCII case by 64-bit hashes. Every row of ``docs`` is a document, also
    if rows share a doc_id; rows without a doc_id are left out. Of items that
    share an item_id, the first text in binary order is searched. Empty tables
    give an empty result.
    """
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    asked = items.where("item_id is not null and text is not null").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").alias("text"))
    groups = -(-asked.count() // GROUP_QUERIES)
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for group in range(groups):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).orderBy("item_id").toLocalIterator()
        queries = Queries.of([(r["item_id"], r["text"]) for r in rows])
        if len(queries.terms):
            found = found.union(_search(plain, queries).select("item_id", "rank", "doc_id", "score"))
    return found


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that are lexically closest to each item of ``benchmark``."""
    return search(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
