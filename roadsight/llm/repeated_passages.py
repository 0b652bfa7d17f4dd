"""Remove passages that repeat an earlier document, by compacting a de Bruijn graph.

Every ``WINDOW`` consecutive words of a document are an edge of the graph.  The
smallest hash of ``GRAM`` words in a window is its anchor.  Equal windows have
equal anchors, so a window is looked at only if several documents have its
anchor.

Windows that follow each other with the same anchor form a path.  If a path's
anchor occurs in no other path, it can't branch, and the path is compared as a
whole, by one row for each document that has it.  Only the paths at branching
anchors, where passages begin, end or were edited, are taken apart into single
windows, once for each different path.  What each document repeats is then put
together again into long spans by its coordinates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.llm.shingles import EXACT, hashed_pieces, mix, rolled
from roadsight.llm.tables import documents, small_or_shuffled, stored

WINDOW, GRAM = 13, 5
#: Rows of a single number, and entries of arrays in a table, that may be broadcast.
BROADCAST_ROWS, BROADCAST_ENTRIES = 4_000_000, 8_000_000

_WORD = re.compile(r"[^ \t-\r]+")


def _anchors(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of ``GRAM`` words in each window."""
    least, width, wanted = mix(rolled(hashes, GRAM)), 1, WINDOW - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    return least


def _windows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For some texts in a row: word hashes, where windows begin, which text each is in, and where that text begins."""
    first = 0
    for hashes, begins in hashed_pieces(texts, EXACT):
        owner = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
        at = np.flatnonzero(owner[:1 - WINDOW] == owner[WINDOW - 1:]) if len(owner) >= WINDOW else np.zeros(0, np.int64)
        yield hashes, at, owner[at] + first, begins
        first += len(begins) - 1


def _all_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of every document, mostly once each."""
    for batch in batches:
        doc_ids = batch.column(0).to_numpy()
        for hashes, at, owner, _ in _windows(batch.column(1)):
            if len(at):
                anchor = _anchors(hashes)[at]
                once = np.unique(mix(anchor + owner.astype(np.uint64)), return_index=True)[1]
                yield pa.RecordBatch.from_arrays([pa.array(anchor[once].view(np.int64)), pa.array(doc_ids[owner[once]])], names=["anchor", "doc_id"])


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows with the same anchor, for the anchors that a document shares with others."""
    names = ["anchor", "path", "doc_id", "text_hash", "at", "n", "windows"]
    for batch in batches:
        doc_ids, text_hashes, shared = batch.column(0).to_numpy(), batch.column(2).to_numpy(), batch.column(3)
        lengths = np.diff(shared.offsets.to_numpy())
        marks = mix(shared.flatten().to_numpy().view(np.uint64) + np.repeat(np.arange(len(lengths)), lengths).astype(np.uint64))
        for hashes, at, owner, begins in _windows(batch.column(1)):
            if not len(at):
                continue
            anchor = _anchors(hashes)[at]
            starts = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])))
            sizes = np.diff(np.append(starts, len(at)))
            chosen = np.isin(mix(anchor[starts] + owner[starts].astype(np.uint64)), marks)
            if not chosen.any():
                continue
            keys = mix(rolled(hashes, WINDOW)[at])
            path, first = np.add.reduceat(keys, starts)[chosen], starts[chosen]
            place = at[first] - begins[np.searchsorted(begins, at[first], "right") - 1]
            windows = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes[chosen])).astype(np.int32), keys[np.repeat(chosen, sizes)].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c.view(np.int64)) for c in (anchor[first], path, doc_ids[owner[first]], text_hashes[owner[first]], place, sizes[chosen])), windows], names=names)


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join runs of repeated windows into spans of words, from ``starts`` up to ``ends``."""
    for batch in batches:
        found = []
        for runs in batch.column(2):
            at, n = (runs.values.field(k).to_numpy() for k in range(2))
            order = np.argsort(at)
            start, end = at[order], np.maximum.accumulate(at[order] + n[order] + WINDOW - 1)
            new = np.append(True, start[1:] > end[:-1])
            found.append((start[new], end[np.append(new[1:], True)]))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *(pa.array([f[k] for f in found], pa.list_(pa.int64())) for k in range(2))],
                                         names=["doc_id", "text_hash", "starts", "ends"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "text", "n_words", "n_removed"]
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part, found = batch.slice(at, 500), []
            for text, starts, ends in zip(*(part.column(k).to_pylist() for k in range(1, 4)), strict=True):
                words = _WORD.findall(text or "")
                kept = words if starts is None else [w for a, b in zip([0, *ends], [*starts, len(words)], strict=True) for w in words[a:b]]
                found.append((None if text is None else " ".join(kept), len(words), len(words) - len(kept)))
            columns = zip(zip(*found, strict=True), (pa.string(), pa.int64(), pa.int64()), strict=True)
            yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c, kind) for c, kind in columns)], names=names)


def _light(table: DataFrame, entries: str) -> DataFrame:
    """Mark a stored table for broadcast if its arrays have few entries in all."""
    return F.broadcast(table) if (table.agg(F.sum(F.size(entries))).first()[0] or 0) <= BROADCAST_ENTRIES else table


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, starts, ends``: the spans of words in each document that earlier documents have too."""
    anchors = docs.mapInArrow(_all_anchors, "anchor long, doc_id long")
    shared = stored(anchors.groupBy("anchor").count().where("count > 1").select("anchor"), "shared_anchors")
    marks = stored(anchors.join(small_or_shuffled(shared, BROADCAST_ROWS), "anchor", "left_semi").groupBy("doc_id").agg(
        F.collect_set("anchor").alias("anchors")), "marked_documents")
    paths = stored(docs.join(_light(marks, "anchors"), "doc_id").select("doc_id", "text", F.xxhash64("text").alias("text_hash"), "anchors").mapInArrow(
        _paths, "anchor long, path long, doc_id long, text_hash long, at long, n long, windows array<long>"), "paths")

    kinds = stored(paths.groupBy("path", "anchor").agg(F.min("doc_id").alias("source"), F.count("*").alias("n_documents")), "kinds_of_paths")
    branching = small_or_shuffled(stored(kinds.groupBy("anchor").count().where("count > 1").select("anchor"), "branching_anchors"), BROADCAST_ROWS)
    whole = paths.select("path", "anchor", "doc_id", "text_hash", "at", "n").join(
        kinds.where("n_documents > 1"), ["path", "anchor"]).where("doc_id > source").select("doc_id", "text_hash", "at", "n")

    taken_apart = paths.join(branching, "anchor", "left_semi").join(kinds.join(branching, "anchor", "left_semi"), ["path", "anchor"]).where("doc_id = source")
    windows = stored(taken_apart.select("anchor", "doc_id", "text_hash", "at", F.posexplode("windows").alias("nth", "window")), "single_windows")
    first = stored(windows.groupBy("window", "anchor").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last")).where("source < last").drop("last"),
                   "repeated_windows")
    single = windows.join(first, ["window", "anchor"]).where("doc_id > source").select(
        "doc_id", "text_hash", F.col("at") + F.col("nth"), F.lit(1).cast("long"))
    return stored(whole.union(single).groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("at", "n")).alias("runs")).mapInArrow(
        _spans, "doc_id long, text_hash long, starts array<long>, ends array<long>"), "repeated_spans")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every word that is part of ``WINDOW`` words in a row which also occur in a document with a smaller doc_id.

    Returns per row ``doc_id``, ``text`` (the words left, with single spaces),
    ``n_words`` (before) and ``n_removed``. Words are what stands between ASCII
    white space, compared unchanged, by 64-bit hashes of the window and its anchor.

    All windows are judged on the input, so a passage stays where it occurs
    first and nowhere else. Repeats within a document stay, and so do those
    between rows that share a doc_id. Rows without a doc_id stay as they are. A
    null text stays null, with 0 words. An empty table gives an empty result.
    """
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    spans = repeated_spans(plain.where("doc_id is not null and text is not null"))
    return plain.withColumn("text_hash", F.xxhash64("text")).join(_light(spans, "starts"), ["doc_id", "text_hash"], "left").select(
        "doc_id", "text", "starts", "ends").mapInArrow(_cut, "doc_id long, text string, n_words long, n_removed long")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each of ``documents`` when repeated passages are removed, as a digest."""
    return remove_repeats(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
