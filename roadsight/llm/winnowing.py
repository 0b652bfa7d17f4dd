"""Document fingerprints by winnowing.

Hashes of all runs of ``GRAM_WORDS`` words are taken in order, and of every
``WINDOW`` neighbouring hashes the smallest is kept (the rightmost of equal
ones), with its position.  Two texts that share ``GRAM_WORDS + WINDOW - 1``
words in a row therefore share a kept hash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadsight.llm.tables import let, words

GRAM_WORDS = 5
#: A power of two.
WINDOW = 8
#: Each kept value holds a hash above these bits, and below them the position counted downwards.
POSITION_BITS = 24
_LAST = (1 << POSITION_BITS) - 1


def _grams(w: Column) -> Column:
    """A value for each run of words; of equal hashes the rightmost has the smallest."""
    def value(i: Column) -> Column:
        gram = F.xxhash64(*(F.get(w, i + k) for k in range(GRAM_WORDS)))
        return F.shiftleft(F.shiftrightunsigned(gram, POSITION_BITS + 1), POSITION_BITS).bitwiseOR(
            F.lit(_LAST) - i.bitwiseAND(F.lit(_LAST)))

    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - GRAM_WORDS, F.lit(0))), value)


def _minima(values: Column, width: int = 1) -> Column:
    """The smallest of each ``WINDOW`` neighbours, by doubling the width; windows are cut off at the end."""
    if width == WINDOW:
        return F.slice(values, F.lit(1), F.greatest(F.size(values) - WINDOW + 1, F.lit(1)))
    return let(values, lambda v: _minima(F.transform(v, lambda x, i: F.least(x, F.get(v, i + width))), 2 * width))


def fingerprint(text: Column) -> Column:
    """The kept values of a text, in order of position.

    A text of fewer than ``GRAM_WORDS`` words has one value, from all its words;
    a null text or one without words has none. Equal texts have equal
    fingerprints. Positions count words from 0, modulo 2^24.
    """
    return let(words(text), lambda w: F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(
        F.array_distinct(_minima(_grams(w)))))


def positions(kept: Column) -> Column:
    """Where the runs of words behind a fingerprint's values begin."""
    return F.transform(kept, lambda x: F.lit(_LAST) - x.bitwiseAND(F.lit(_LAST)))


def hashes(kept: Column) -> Column:
    """The distinct hashes of a fingerprint, without positions."""
    return F.array_distinct(F.transform(kept, lambda x: F.shiftright(x, POSITION_BITS)))


def likeness(one: Column, two: Column) -> Column:
    """Common hashes of two fingerprints as a share of all their hashes; 1 if both are empty."""
    return let(hashes(one), lambda a: let(hashes(two), lambda b: let(F.size(F.array_intersect(a, b)), lambda common:
        F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(common / (F.size(a) + F.size(b) - common)))))


def as_text(kept: Column) -> Column:
    """A fingerprint as a string of its values."""
    return F.array_join(kept.cast("array<string>"), ",")
