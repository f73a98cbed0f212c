"""Column expressions shared by the corpus operators. All of them run in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmart.functions.arrays import let

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """Split text into an ordered array of words. Null text returns an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def sorted_contains(sorted_array: Column, value: Column) -> Column:
    """Check whether a sorted array contains a value, using binary search."""

    def binary_search(target: Column) -> Column:
        def advance(low: Column, power: Column) -> Column:
            probe = low + F.pow(2, power).cast("int")
            return F.when(F.get(sorted_array, probe - 1) <= target, probe).otherwise(
                low
            )

        powers = F.sequence(F.length(F.bin(F.size(sorted_array))) - 1, F.lit(0))
        return F.get(
            sorted_array, F.aggregate(powers, F.lit(0), advance) - 1
        ).eqNullSafe(target)

    return let(value, binary_search)


def deterministic_uniform(seed: int, *key_cols: Column | str) -> Column:
    """Hash the seed and key columns to a uniform value in (0, 1) that is stable across retries."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 12) + 0.5) / 2**52
