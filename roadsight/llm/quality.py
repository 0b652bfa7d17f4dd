"""A quality classifier on raw bytes: a small convolutional network in numpy.

A text is cut into overlapping chunks that cover all of it.  Learned filters
slide over the embedded bytes of each chunk; the strongest response of each
filter in a chunk is kept (max-pooling), averaged over the chunks, and combined
into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.llm.tables import documents

CHUNK, OVERLAP = 512, 64
WIDTH, STRIDE = 8, 4
EMBEDDING, FILTERS = 8, 16
#: Most labelled documents learned from, each with its whole text.
TRAINING_DOCUMENTS = 3000
EPOCHS, BATCH, RATE = 12, 32, 0.01
THRESHOLD = 0.3
#: Chunks worked on together.
BLOCK = 512

_PAD = 256
_PLACES = (CHUNK - WIDTH) // STRIDE + 1


def chunks(data: bytes) -> np.ndarray:
    """All chunks of a text, one per row; the last one is padded. An empty text has one empty chunk."""
    step = CHUNK - OVERLAP
    n = max(1, -(-(len(data) - OVERLAP) // step))
    padded = np.full(step * n + OVERLAP, _PAD, np.int16)
    padded[:len(data)] = np.frombuffer(data, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::step]


@dataclass
class Network:
    """Weights: byte embedding, filters with their biases, and the final combination."""

    embedding: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    output: np.ndarray
    offset: np.ndarray

    @classmethod
    def random(cls, seed: int = 5) -> Network:
        draw = np.random.default_rng(seed).standard_normal
        return cls(*(x.astype(np.float32) for x in (
            np.vstack([draw((256, EMBEDDING)), np.zeros(EMBEDDING)]), draw((WIDTH * EMBEDDING, FILTERS)) / 8,
            np.zeros(FILTERS), draw(FILTERS) / 4, np.zeros(1))))

    def _windows(self, rows: np.ndarray) -> np.ndarray:
        flat = self.embedding[rows].reshape(len(rows), -1)
        return np.lib.stride_tricks.sliding_window_view(flat, WIDTH * EMBEDDING, axis=1)[:, ::STRIDE * EMBEDDING]

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per chunk the strongest response of each filter, and where it was."""
        strongest, where = np.empty((len(rows), FILTERS), np.float32), np.empty((len(rows), FILTERS), np.int64)
        for at in range(0, len(rows), BLOCK):
            part = slice(at, at + BLOCK)
            response = np.ascontiguousarray(self._windows(rows[part])).reshape(-1, WIDTH * EMBEDDING) @ self.filters
            response = response.reshape(-1, _PLACES, FILTERS)
            where[part] = response.argmax(axis=1)
            strongest[part] = np.take_along_axis(response, where[part][:, None], axis=1)[:, 0]
        return np.maximum(strongest + self.biases, 0), where

    def strongest(self, rows: np.ndarray) -> np.ndarray:
        response = np.ascontiguousarray(self._windows(rows)).reshape(-1, WIDTH * EMBEDDING) @ self.filters
        return np.maximum(response.reshape(len(rows), _PLACES, FILTERS).max(axis=1) + self.biases, 0)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """A probability per text, in memory bounded by the block size and one text."""
        sums, counts = np.zeros((len(texts), FILTERS)), np.zeros(len(texts))
        held, owners, size = [], [], 0

        def flush() -> None:
            np.add.at(sums, np.concatenate(owners), self.strongest(np.concatenate(held)))

        for i, text in enumerate(texts):
            own = chunks(text)
            counts[i] = len(own)
            for at in range(0, len(own), BLOCK):
                held.append(own[at:at + BLOCK])
                owners.append(np.full(len(held[-1]), i))
                size += len(held[-1])
                if size >= BLOCK:
                    flush()
                    held, owners, size = [], [], 0
        if held:
            flush()
        return 1 / (1 + np.exp(-np.clip(sums / counts[:, None] @ self.output + self.offset, -30, 30)))

    def _gradients(self, rows: np.ndarray, owners: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy; ``owners`` numbers each chunk's text."""
        pooled, where = self.pooled(rows)
        counts = np.bincount(owners, minlength=len(labels))[:, None]
        means = np.zeros((len(labels), FILTERS), np.float32)
        np.add.at(means, owners, pooled)
        means /= counts
        error = (1 / (1 + np.exp(-(means @ self.output + self.offset))) - labels) / len(labels)
        back = ((error[:, None] * self.output / counts)[owners] * (pooled > 0)).astype(np.float32)
        seen = rows[np.arange(len(rows))[:, None, None], (where * STRIDE)[:, :, None] + np.arange(WIDTH)]
        inputs = self.embedding[seen].reshape(len(rows), FILTERS, -1)
        embedding = np.zeros_like(self.embedding)
        np.add.at(embedding, seen.reshape(-1), (back[:, :, None] * self.filters.T).reshape(-1, EMBEDDING))
        embedding[_PAD] = 0
        return [embedding, np.einsum("cf,cfi->if", back, inputs), back.sum(axis=0), means.T @ error, error.sum(keepdims=True)]

    def fit(self, texts: list[np.ndarray], labels: np.ndarray) -> Network:
        """Adam on shuffled batches; both labels weigh what they weigh in the sample."""
        rng, weights = np.random.default_rng(1), [self.embedding, self.filters, self.biases, self.output, self.offset]
        first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for epoch in range(EPOCHS):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), BATCH):
                own = order[at:at + BATCH]
                owners = np.repeat(np.arange(len(own)), [len(texts[i]) for i in own])
                step += 1
                for k, g in enumerate(self._gradients(np.concatenate([texts[i] for i in own]), owners, labels[own])):
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.001 * (g * g - second[k])
                    rate = RATE * (1 - epoch / EPOCHS) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                    weights[k] -= (rate * first[k] / (np.sqrt(second[k]) + 1e-8)).astype(np.float32)
        return self


def learn(docs: DataFrame, labels: DataFrame) -> Network:
    """Fit the network to at most ``TRAINING_DOCUMENTS`` documents with a 0 or 1 in ``labels.quality``.

    They are drawn by a hash of doc_id. Without any, the network stays untrained.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    drawn = known.join(docs.select("doc_id").distinct(), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    sample = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(drawn), "doc_id").select("text", "quality")
    rows = sorted((r["quality"], (r["text"] or "").encode()) for r in sample.collect())  # the order of rows must not matter
    return Network.random().fit([chunks(text) for _, text in rows], np.array([label for label, _ in rows], np.float32))


def score_quality(docs: DataFrame, network: Network) -> DataFrame:
    """``doc_id, score`` for each row: the probability of good quality, from the whole text.

    Null texts count as empty; empty texts get a score too. Repeated rows get
    equal scores; an empty table stays empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                scores = network.scores([(t or "").encode() for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")


def _held_out() -> Column:
    """A fifth of the documents, by a checksum of their number, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every row of ``documents``, learned from ``labels`` of four fifths of them."""
    docs = documents(spark, tables_dir)
    network = learn(docs.where(~_held_out()), spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_quality(docs, network).select("doc_id", _held_out().alias("held_out"), "score",
                                               (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
