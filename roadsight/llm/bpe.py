"""Byte-level BPE by dynamic programming over prefixes.

For every prefix of a byte string exactly one token can end its encoding.
:class:`PrefixEncoding` stores that token per prefix, which makes appending
exact and cheap, and limits the work after an edit to its surroundings.
Whole texts are first cut by the tokenizer's split pattern, and each piece is
encoded on its own.
"""

from __future__ import annotations

import base64
import functools
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.llm.tables import documents

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Encoded pieces and checked token pairs that a worker remembers; then it starts afresh.
REMEMBERED = 400_000
PART_CHARS = 1_000_000
_BETWEEN_WORDS = regex.compile(r"\S(?= \S)").search


class Vocabulary:
    """The tokens of a rank file and which of them may stand side by side."""

    def __init__(self, rank_file: bytes) -> None:
        rows = [line.split() for line in rank_file.splitlines() if line]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        #: The length of the longest token that ends with these three bytes.
        self.longest_ending: dict[bytes, int] = {}
        for token in sorted(self.ranks, key=len):
            if len(token) > 2:
                self.longest_ending[token[-3:]] = len(token)
        #: Checked pairs of tokens, both in one number.
        self.pairs: dict[int, bool] = {}
        self._edges: dict[tuple[int, int], list[tuple[bytes, float]]] = {}

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge made this one; None for a single byte."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            _, at = min((self.ranks.get(parts[i] + parts[i + 1], len(self.ranks)), i) for i in range(len(parts) - 1))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return (parts[0], parts[1]) if len(parts) == 2 else None

    def _edge(self, token: int, side: int) -> list[tuple[bytes, float]]:
        """What stood at one end of the token while it was merged, each with the rank of the merge that ended it."""
        known = self._edges.get((token, side))
        if known is None:
            part, ended, known = self.tokens[token], float("inf"), []
            while part is not None:
                known.append((part, ended))
                ended, halves = self.ranks[part], self._halves(part)
                part = halves and halves[side]
            self._edges[token, side] = known
        return known

    def allowed(self, left: int, right: int) -> bool:
        """Whether ``right`` may follow ``left``: no merge across their border comes before those within them.

        Merges happen in order of rank, equal ranks from left to right.
        """
        known = self.pairs.get(left << 32 | right)
        if known is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            rank = self.ranks.get
            known = self.pairs[left << 32 | right] = not any(
                (across := rank(a + b)) is not None and across < a_ended and across <= b_ended
                for a, a_ended in self._edge(left, 1) for b, b_ended in self._edge(right, 0))
        return known


class PrefixEncoding:
    """A byte string with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b"") -> None:
        self.vocabulary, self.data, self.last = vocabulary, b"", []
        self.append(data)

    def _extend(self, end: int) -> None:
        """Store the token that ends the prefix of ``end`` bytes; the shorter prefixes have theirs."""
        data, last, rank, known = self.data, self.last, self.vocabulary.ranks.get, self.vocabulary.pairs.get
        longest = self.vocabulary.longest_ending.get(data[end - 3:end], 2) if end > 2 else 2
        for start in range(end - longest if end > longest else 0, end):
            token = rank(data[start:end])
            if token is not None:
                if not start:
                    break
                allowed = known(last[start - 1] << 32 | token)
                if allowed or allowed is None and self.vocabulary.allowed(last[start - 1], token):
                    break
        else:
            raise ValueError(f"no token ends the prefix of {end} bytes")
        last.append(token)

    def append(self, data: bytes) -> None:
        """Add bytes at the end; what is stored stays valid."""
        old, self.data = len(self.data), self.data + data
        for end in range(old + 1, len(self.data) + 1):
            self._extend(end)

    def turn_into(self, data: bytes) -> None:
        """Become another string, keeping the prefixes that both have in common."""
        common = len(data)
        while data[:common] != self.data[:common]:
            common -= 1
        del self.last[common:]
        self.data = self.data[:common]
        self.append(data[common:])

    def replace(self, start: int, stop: int, data: bytes) -> int:
        """Replace ``[start:stop]``; returns how many prefixes were encoded again.

        Behind the edit the old tokens hold again once as many in a row agree
        as the longest token has bytes.
        """
        tail, self.data = self.last[stop:], self.data[:start] + data + self.data[stop:]
        del self.last[start:]
        behind, agreed = start + len(data), 0
        for end in range(start + 1, len(self.data) + 1):
            self._extend(end)
            if end > behind:
                agreed = agreed + 1 if self.last[-1] == tail[end - behind - 1] else 0
                if agreed == self.vocabulary.longest:
                    self.last += tail[end - behind:]
                    return end - start
        return len(self.data) - start

    def tokens(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end - 1])
            end -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


class Encoder:
    """Encodes whole texts, and remembers the ids of the pieces met before."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary, self.split = vocabulary, regex.compile(PATTERN).findall
        self.known: dict[str, bytes] = {}

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pieces in alphabetical order, so that each begins with prefixes of the one before."""
        prefixes = PrefixEncoding(self.vocabulary)
        for data, piece in sorted((piece.encode(), piece) for piece in pieces):
            token = self.vocabulary.ranks.get(data)
            if token is None:
                prefixes.turn_into(data)
            self.known[piece] = array("i", prefixes.tokens() if token is None else [token]).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Per text its token ids as 32-bit integers."""
        found: list[list[bytes]] = [[] for _ in texts]
        held, size = [], 0
        for i, part in ((i, part) for i, text in enumerate(texts) for part in parts(text)):
            held.append((i, self.split(part)))
            size += len(part)
            if size >= PART_CHARS:
                self._encode(held, found)
                held, size = [], 0
        self._encode(held, found)
        return [b"".join(f) for f in found]

    def _encode(self, held: list[tuple[int, list[str]]], found: list[list[bytes]]) -> None:
        met = set().union(*(pieces for _, pieces in held))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn(met.difference(self.known))
        for i, pieces in held:
            found[i].append(b"".join(map(self.known.__getitem__, pieces)))


def parts(text: str) -> Iterator[str]:
    """A long text in parts of about ``PART_CHARS``, cut where the split pattern always begins a new piece.

    That is at a single space between two characters that are no white space.
    """
    at = 0
    while len(text) - at > PART_CHARS and (cut := _BETWEEN_WORDS(text, at + PART_CHARS)):
        yield text[at:cut.end()]
        at = cut.end()
    yield text[at:]


@functools.lru_cache(2)
def _encoder(rank_file: bytes) -> Encoder:
    return Encoder(Vocabulary(rank_file))


@functools.lru_cache(2)
def _token_bytes(rank_file: bytes) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes in a row, by id, and where each begins."""
    tokens = Vocabulary(rank_file).tokens
    parts = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
    return np.frombuffer(b"".join(parts), np.uint8), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


def _rank_file(spark: SparkSession, tokenizer_dir: str | None):
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return spark.sparkContext.broadcast(file.read())  # under 1 MB, whatever the corpus


def encode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id, ids``: the token ids of every whole text, without special tokens.

    Null and empty texts have no ids. Rows stay in number and order; an empty
    table stays empty. ``tokenizer_dir`` holds the rank file (default: the
    environment variable TOKENIZER_DIR).
    """
    ranks = _rank_file(docs.sparkSession, tokenizer_dir)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                packed = encoder.encode([t or "" for t in part.column(1).to_pylist()])
                ends = np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])])
                flat = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(packed))])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)
                yield pa.RecordBatch.from_arrays([part.column(0), ids], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id, ids, decoded``: the bytes that the ids stand for (null ids: none)."""
    ranks = _rank_file(encoded.sparkSession, tokenizer_dir)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, begins = _token_bytes(ranks.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = part.column(1).flatten().to_numpy(zero_copy_only=False)
                sizes = begins[ids + 1] - begins[ids]
                ends = np.concatenate([[0], np.cumsum(sizes)])
                flat = data[np.arange(ends[-1]) + np.repeat(begins[ids] - ends[:-1], sizes)]
                rows = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(part.column(1)), 0).to_numpy(zero_copy_only=False))])
                decoded = pa.Array.from_buffers(pa.large_binary(), part.num_rows, [None, pa.py_buffer(ends[rows].astype(np.int64).tobytes()), pa.py_buffer(flat.tobytes())])
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), decoded.cast(pa.binary())], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def encoding_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens per document, with digests of its ids and of the text decoded from them."""
    both = decode(encode(docs, tokenizer_dir), tokenizer_dir)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every text of ``documents``."""
    return encoding_digests(documents(spark, tables_dir))
