"""Hashed word shingles of many texts at once, in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_U = np.uint64
_ODD = _U(0x9E3779B97F4A7C15)
_ODD_INVERSE = _U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


@dataclass(frozen=True)
class Alphabet:
    """Which bytes words consist of, and a number for each byte; bytes with equal numbers count as equal."""

    inside: np.ndarray
    values: np.ndarray


def _bytes(*inside: int) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[*inside]] = True
    return table


#: Words are runs of ASCII letters, digits and non-ASCII bytes; A-Z counts as a-z.
PLAIN = Alphabet(_bytes(*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)),
                 np.concatenate([_BYTE[:65], _BYTE[97:123], _BYTE[91:]]))
#: Words are whatever stands between ASCII white space, unchanged.
EXACT = Alphabet(~_bytes(*range(9, 14), 32), _BYTE)
_powers = {"up": np.ones(1, _U), "down": np.ones(1, _U)}


def _power(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the odd multiplier, or of its inverse, modulo 2^64."""
    if len(_powers[kind]) < n:
        steps = np.full(n + n // 4, _ODD if kind == "up" else _ODD_INVERSE, _U)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread all bits of 64-bit values over the whole word."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


def word_hashes(data: np.ndarray, bounds: np.ndarray, alphabet: Alphabet = PLAIN) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of the texts ``data[bounds[i]:bounds[i + 1]]``.

    Returns the hashes and, per text, where its words begin in them.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = alphabet.inside[data]
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # a text may end and the next begin within a run
    first[cuts], last[cuts - 1] = True, True
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    total = np.zeros(len(data) + 1, _U)
    np.cumsum(alphabet.values[data] * _power("up", len(data)), out=total[1:])
    hashes = mix((total[ends] - total[starts]) * _power("down", len(data) + 1)[starts])
    return hashes, np.searchsorted(starts, bounds)


def rolled(hashes: np.ndarray, width: int) -> np.ndarray:
    """A value for each ``width`` neighbouring hashes, not mixed yet."""
    joined = np.zeros(max(0, len(hashes) - width + 1), _U)
    for k in range(width):
        joined = joined * _ODD + hashes[k:k + len(joined)]
    return joined


def hashed_pieces(texts: pa.Array, alphabet: Alphabet = PLAIN, piece_bytes: int = 1 << 21) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The word hashes of some texts in a row, and where each text's begin and the last one's end.

    A null text has none. A piece has about ``piece_bytes`` or one text, so memory does not grow with the batch.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + piece_bytes, "right")) - 1)
        to = min(to, len(texts))
        yield word_hashes(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at], alphabet)
        at = to


def word_lists(texts: pa.Array, alphabet: Alphabet = PLAIN) -> Iterator[np.ndarray]:
    """Per text the hashes of its words in order."""
    for hashes, begins in hashed_pieces(texts, alphabet):
        for a, b in zip(begins[:-1], begins[1:], strict=True):
            yield hashes[a:b]


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its word shingles.

    A text with fewer words than ``width`` has one shingle of all its words; a
    null text or one without words has none.
    """
    for hashes, begins in hashed_pieces(texts):
        joined = mix(rolled(hashes, width))
        for a, b in zip(begins[:-1], begins[1:], strict=True):
            if b - a >= width:
                yield np.unique(joined[a:b - width + 1])
            elif b > a:
                one = _U(b - a)
                for h in hashes[a:b]:
                    one = _U((int(one) * int(_ODD) + int(h)) & 0xFFFFFFFFFFFFFFFF)
                yield np.array([one], _U)
            else:
                yield np.zeros(0, _U)
