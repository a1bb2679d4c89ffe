"""Winnowed fingerprints of texts, by Spark expressions alone.

A rolling hash covers every run of four words: each word's hash moves up by a
bit per following word. Of each eight neighbouring hashes the smallest is
chosen, the rightmost of equal ones, with its position. Texts that share eleven
words in a row therefore always share a chosen hash. In long runs without white
space, as in scripts that have none, single characters count as words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sectorflow.llm.expressions import let, words

GRAM_WORDS = 4
WINDOW = 8
# Characters of a word; each further one is a word of its own.
LONGEST_WORD = 24
# A chosen value holds 40 bits of hash above the position, which counts down.
_POSITION_BITS = 24
_POSITIONS = (1 << _POSITION_BITS) - 1


def _rolled(hashes: Column) -> Column:
    """Hashes of all runs of four words, put together from those of two, with their positions.

    The last three are null. Of equal hashes the rightmost has the smallest value.
    """
    pairs = F.transform(hashes, lambda h, i: F.shiftleft(h, 1).bitwiseXOR(F.get(hashes, i + 1)))
    return let(pairs, lambda p: F.transform(p, lambda h, i: _placed(F.shiftleft(h, 2).bitwiseXOR(F.get(p, i + 2)), i)))


def _placed(value: Column, at: Column) -> Column:
    return value.bitwiseOR(F.lit(_POSITIONS)) - at.bitwiseAND(F.lit(_POSITIONS))


def _chosen(grams: Column) -> Column:
    """The smallest value of each window, each once; fewer values are one window."""
    least = grams
    for width in (1, 2, 4):
        least = let(least, lambda v, width=width: F.transform(v, lambda x, i: F.least(x, F.get(v, i + width))))
    count = F.size(grams) - (GRAM_WORDS - 1)
    return F.array_distinct(F.slice(least, 1, F.greatest(count - (WINDOW - 1), F.lit(1))))


def _parted(text: Column) -> Column:
    """The text with a space before each character that follows ``LONGEST_WORD`` others without white space."""
    run = f"[^ \\t-\\r]{{{LONGEST_WORD}}}"
    return F.when(text.rlike(f"{run}[^ \\t-\\r]"), F.regexp_replace(text, f"(?<={run})(?=[^ \\t-\\r])", " ")).otherwise(text)


def fingerprint(text: Column) -> Column:
    """The chosen values in text order; ``hashes`` and ``positions`` take them apart.

    Case does not matter, and positions count words from 0. A text of fewer
    than four words has the hash of its whole word sequence; a null text or one
    without words has an empty array.
    """
    def of_words(found: Column) -> Column:
        short = F.when(F.size(found) > 0, F.array(_placed(F.xxhash64(found), F.lit(0)))).otherwise(F.array().cast("array<bigint>"))
        grams = let(F.transform(found, lambda w: F.xxhash64(w)), _rolled)
        return F.when(F.size(found) < GRAM_WORDS, short).otherwise(let(grams, _chosen))

    return let(let(F.lower(text), lambda t: words(_parted(t))), of_words)


def hashes(found: Column) -> Column:
    return F.transform(found, lambda v: F.shiftright(v, _POSITION_BITS))


def positions(found: Column) -> Column:
    return F.transform(found, lambda v: (F.lit(_POSITIONS) - v.bitwiseAND(F.lit(_POSITIONS))).cast("int"))


def digest(found: Column) -> Column:
    """A short text that is equal for equal fingerprints."""
    return F.lower(F.concat(*(F.lpad(F.hex(F.xxhash64(F.lit(part), found)), 16, "0") for part in (1, 2))))


def likeness(one: Column, other: Column) -> Column:
    """Shared hashes of two fingerprints among all of theirs, from 0 to 1; two empty ones are alike."""
    one, other = hashes(one), hashes(other)
    every = F.size(F.array_union(one, other))
    return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / every)
