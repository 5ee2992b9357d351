"""Words and word n-grams as Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """Maximal runs of anything but white space (space, tab to carriage return); empty for a null text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))


def word_hashes(text: Column) -> Column:
    return F.transform(words(text), lambda word: F.xxhash64(word))


def lowered(text: Column) -> Column:
    """A-Z lower-cased."""
    return F.translate(text, UPPER, UPPER.lower())


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often and wherever ``body`` uses it.

    Without this, the optimizer may copy the value's expression into a lambda
    function and compute a whole array again for each of its elements.
    """
    return F.get(F.transform(F.array(value), body), 0)


def ngrams(hashes: Column, size: int) -> Column:
    """A hash of each ``size`` neighbours in an array of hashes, in order."""
    return bound(hashes, lambda own: F.when(F.size(own) >= size, F.transform(
        F.sequence(F.lit(0), F.size(own) - size),
        lambda at: F.xxhash64(*[F.get(own, at + i) for i in range(size)]))).otherwise(F.array().cast("array<bigint>")))
