"""Language identification with hyperdimensional profiles.

Every letter has a random vector of -1 and 1.  A letter trigram's vector binds
(multiplies) those of its letters, each permuted by its place.  A text's vector
bundles (adds) its trigrams, and a language's prototype bundles the texts
learned.  A text gets the language whose prototype has the largest cosine with
it, after the mean of all prototypes has been taken from both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.llm.tables import documents

DIMENSIONS = 512
UNKNOWN = "und"
#: Texts that are worked on together, by number of characters.
PIECE_CHARS = 250_000

_CODES = 64
_rng = np.random.default_rng(3)
_LETTERS = _rng.choice(np.array([-1, 1], np.int8), (_CODES, DIMENSIONS))
_FIRST, _SECOND = np.roll(_LETTERS, 2, axis=1), np.roll(_LETTERS, 1, axis=1)


def _code(char: str) -> int:
    """0 for what is no letter, a number for each of a-z, one of the other numbers for any other letter."""
    if not char.isalpha():
        return 0
    low = ord(char.lower()[0])
    return low - 96 if 97 <= low <= 122 else 27 + low % 37


_TABLE = np.array([_code(chr(i)) for i in range(0x10000)], np.uint8)


def vectors(texts: list[str]) -> np.ndarray:
    """A row per text: the sum of its trigram vectors (all 0 for a text without letters)."""
    points = np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = _TABLE[np.minimum(points, 0xFFFF)]
    for point in np.unique(points[points > 0xFFFF]):
        codes[points == point] = _code(chr(point))
    row = np.repeat(np.arange(len(texts) + 1), np.diff([0, *np.cumsum([len(t) + 1 for t in texts]), len(points)]))[:len(points)]
    wide = codes.astype(np.int32)
    middle = np.flatnonzero(codes[1:-1]) + 1
    grams = (wide[middle - 1] * _CODES + wide[middle]) * _CODES + wide[middle + 1]
    present = np.flatnonzero(np.bincount(grams, minlength=_CODES**3))
    place = np.zeros(_CODES**3, np.int64)
    place[present] = np.arange(len(present))
    rows = row[middle - 1]  # each text is preceded by one separator
    counts = np.bincount(rows * len(present) + place[grams], minlength=len(texts) * len(present))
    bound = _FIRST[present // _CODES**2] * _SECOND[present // _CODES % _CODES] * _LETTERS[present % _CODES]
    return counts.reshape(len(texts), -1).astype(np.float32) @ bound.astype(np.float32)


def _pieces(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row number of the first text, and the vectors of the texts from there on."""
    begin, held, size = 0, [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= PIECE_CHARS or len(held) == 256:
            yield begin, vectors(held)
            begin, held, size = begin + len(held), [], 0
    if held:
        yield begin, vectors(held)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-9)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column(1).to_pylist(), object)
        for begin, rows in _pieces(batch.column(0)):
            own = langs[begin:begin + len(rows)]
            for lang in set(own):
                totals[lang] = totals.get(lang, 0) + _unit(rows[own == lang]).sum(axis=0, dtype=np.float64)
    yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.string()), pa.array([v.tolist() for v in totals.values()], pa.list_(pa.float64()))],
                                     names=["lang", "profile"])


def learn(labelled: DataFrame) -> dict[str, np.ndarray]:
    """A prototype per language, from all rows with ``text`` and ``lang``; others are left out.

    The result has ``DIMENSIONS`` numbers per language, however many texts there are.
    """
    rows = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).where("text is not null and lang is not null")
    parts = rows.mapInArrow(_profiles, "lang string, profile array<double>")
    sums = parts.select("lang", F.posexplode("profile").alias("at", "x")).groupBy("lang", "at").agg(F.sum("x").alias("x"))
    found: dict[str, np.ndarray] = {}
    for row in sums.toLocalIterator():
        found.setdefault(row["lang"], np.zeros(DIMENSIONS))[row["at"]] = row["x"]
    return {lang: found[lang] for lang in sorted(found) if found[lang].any()}


class Identifier:
    """Finds the likeliest language of texts; one without a letter, and every text if no language was learned, is ``und``."""

    def __init__(self, prototypes: dict[str, np.ndarray]) -> None:
        self.names = np.array([*prototypes, UNKNOWN], object)
        profiles = _unit(np.array([*prototypes.values()]).reshape(-1, DIMENSIONS))
        self.mean = profiles.mean(axis=0) if len(prototypes) > 1 else np.zeros(DIMENSIONS)
        self.centred = _unit(profiles - self.mean)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Per text its language and a confidence from 0 to 1; of equal scores the alphabetically first language wins."""
        best, scores = np.full(len(texts), len(self.names) - 1), np.zeros(len(texts))
        for begin, rows in _pieces(texts) if len(self.centred) else ():
            cosines = _unit(_unit(rows) - self.mean) @ self.centred.T
            known = rows.any(axis=1)
            at = slice(begin, begin + len(rows))
            best[at] = np.where(known, cosines.argmax(axis=1), len(self.names) - 1)
            scores[at] = np.where(known, (1 + np.clip(cosines.max(axis=1), -1, 1)) / 2, 0)
        return self.names[best], scores


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row: the likeliest language and a confidence from 0 to 1.

    Null texts and texts without a letter get ``und`` and 0, and so does every
    text if no language was learned. Of equal scores the alphabetically first
    language wins. Repeated rows get equal answers; an empty table stays empty.
    """
    find = Identifier(prototypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = find(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def _held_out() -> Column:
    """A quarter of the documents, by a checksum of their number, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every row of ``documents``, learned from three quarters of them."""
    docs = documents(spark, tables_dir)
    return identify(docs, learn(docs.where(~_held_out()))).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents in some language, those without a ``lang`` now with the one that their text is in.

    Languages are learned from the documents that have a ``lang``. Rows whose
    text is null or has no letter go; each row is judged by itself, also if rows
    share a doc_id. If no document has a ``lang``, all texts with letters stay
    as they are.
    """
    prototypes = learn(docs)
    find = Identifier(prototypes or {"any": np.ones(DIMENSIONS)})
    text, lang = docs.columns.index("text"), docs.columns.index("lang")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, _ = find(batch.column(text))
            if prototypes:
                filled = pc.coalesce(batch.column(lang), pa.array(names, pa.string()))
                batch = batch.set_column(lang, batch.schema.field(lang), filled)
            yield batch.filter(pa.array(names != UNKNOWN))

    return docs.mapInArrow(run, docs.schema)
