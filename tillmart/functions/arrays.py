"""Helpers for expressions that iterate over large arrays in subquadratic time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it in a loop."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, such as its running sum.

    Appending to an array copies it, so a plain fold would take quadratic time. Instead, each
    pass doubles the range that an element covers (Hillis-Steele scan).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        passes = F.sequence(F.lit(0), F.length(F.bin(F.size(array))) - 1)
        return F.aggregate(passes, array, scan_step)

    return let(values, scan)
