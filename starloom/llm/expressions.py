"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of characters other than these ASCII white-space characters.
SPACES = r"[\x20\x09-\x0D]+"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once per row, however often `use` refers to it in lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    """Words of a text, in order; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def shingle_hashes(words: Column, length: int) -> Column:
    """Hash of every run of `length` words; a shorter sequence of words is one shingle, no words give none."""

    def windows(hashed: Column) -> Column:
        starts = F.slice(hashed, F.lit(1), F.greatest(F.size(hashed) - (length - 1), F.least(F.size(hashed), F.lit(1))))
        return F.transform(starts, lambda first, at: F.xxhash64(first, *[F.get(hashed, at + offset) for offset in range(1, length)]))

    return bind(F.transform(words, lambda word: F.xxhash64(word)), windows)
