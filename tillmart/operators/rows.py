"""DataFrame helpers for deduplication, comparison and blocking predicate pushdown."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, sorted by `order_by` with nulls first."""
    return _deduplicate_by_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key, sorted by `order_by` with nulls first."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Keep one row per key. Unlike a window, an aggregate reduces hot keys before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_fn(F.struct(*value_cols), F.struct(*order_by)).alias("chosen")
    )
    return deduplicated_df.select(*keys, "chosen.*").select(df.columns)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def literal_rows(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals in the query plan, so no Python worker is needed."""
    values = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.range(0, 1, 1, 1).select(
        F.inline(values.cast(f"array<struct<{schema}>>"))
    )


def all_not_null(*columns: Column | str) -> Column:
    return reduce(lambda left, right: left & right, map(F.isnotnull, columns))


def isin_null_safe(column: Column, values: Collection) -> Column:
    """Like `isin`, but never returns null, and `None` in `values` matches nulls."""
    non_null_values = [value for value in values if value is not None]
    if None in values:
        return column.isNull() | column.isin(non_null_values)
    return column.isNotNull() & column.isin(non_null_values)


def labels_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in conditions.items()))
    )


def evaluate_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns without letting downstream filters re-evaluate them.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which
    would parse a record once per reference. A generator blocks this predicate pushdown.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def fingerprint(df: DataFrame) -> DataFrame:
    """Return a single row with the row count and an order-independent checksum."""
    row_hash = F.xxhash64(*df.columns, *(F.isnull(name) for name in df.columns))
    return df.agg(
        F.count("*").alias("row_count"),
        F.sum(row_hash.cast("decimal(28,0)")).alias("checksum"),
    )
