"""Skew-tolerant window functions: previous value, next value and running totals.

A window sorts each group in one task, which fails once a group holds a large share of a big
table. This module samples the data to detect skewed groups and splits each into consecutive
blocks. The window runs per block, and one summary row per block carries values across block
boundaries. Sampling only determines the boundaries, so results are always exact. Without a skewed
group, the plan is a single window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillmart.functions.text import LOSSLESS_JSON_OPTIONS
from tillmart.session import shuffle_partitions

# Limit the size of the collected sample and the broadcast block summaries.
MAX_BLOCKS = 8_192
SAMPLES_PER_BLOCK = 16
_BLOCKS_PER_PARTITION = 4

_BLOCK = "_block"


@dataclass(frozen=True)
class _BlockBoundaries:
    """Split points for skewed groups, held as a sorted array of `count` values of `position`."""

    points: Column
    count: int
    position: Column
    is_hot: Column

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> _BlockBoundaries | None:
        num_blocks = min(
            _BLOCKS_PER_PARTITION * shuffle_partitions(df.sparkSession), MAX_BLOCKS
        )
        fraction = min(1.0, num_blocks * SAMPLES_PER_BLOCK / max(df.count(), 1))
        group_hash = F.xxhash64(F.lit(0), *keys)
        position = F.struct(group_hash.alias("_group"), *order_by)
        positions_df = df.select(position.alias("position"))
        # Serialize positions as JSON so that every type round-trips through the driver unchanged.
        quantiles = (
            positions_df.sample(fraction, seed=0)
            .agg(F.sort_array(F.collect_list("position")).alias("sample"))
            .select(F.posexplode("sample").alias("index", "position"))
            .filter(F.col("index") % SAMPLES_PER_BLOCK == 0)
            .select(
                F.col("position._group").alias("group"),
                F.to_json("position", LOSSLESS_JSON_OPTIONS).alias("text"),
            )
            .collect()
        )
        boundaries = [
            curr for prev, curr in pairwise(quantiles) if prev.group == curr.group
        ]
        if not boundaries:
            return None
        points = F.from_json(
            F.lit(f"[{','.join(row.text for row in boundaries)}]"),
            f"array<{positions_df.schema['position'].dataType.simpleString()}>",
            LOSSLESS_JSON_OPTIONS,
        )
        return cls(
            points,
            len(boundaries),
            position,
            group_hash.isin(sorted({row.group for row in boundaries})),
        )

    def with_block(self, df: DataFrame) -> DataFrame:
        """Add a block index to each row of a skewed group: the number of boundaries up to it.

        The binary search is a single `aggregate` expression, as unrolling it stalls the optimizer.
        """
        strides = F.lit(
            [2**power for power in reversed(range(self.count.bit_length()))]
        )

        def find_block_index(position: Column) -> Column:
            def advance(index: Column, stride: Column) -> Column:
                can_advance = F.get(self.points, index + stride - 1) <= position
                return F.when(can_advance, index + stride).otherwise(index)

            return F.aggregate(strides, F.lit(0), advance)

        # Wrap the position in an array so it is evaluated once per row, not at every search step.
        block_index = F.transform(F.array(self.position), find_block_index)[0]
        return df.withColumn(_BLOCK, F.when(self.is_hot, block_index))


@dataclass(frozen=True)
class GroupOrder:
    """A window partitioned by `keys` and sorted by `order`, ascending with nulls first.

    `order` must be unique within each group. `cuts` holds the block boundaries, or `None` if no
    group is skewed.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: _BlockBoundaries | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> GroupOrder:
        """Detect skewed groups in `df`. This reads it twice, so materialize expensive inputs."""
        return cls(keys, order_by, _BlockBoundaries.find(df, keys, order_by))

    def with_previous(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the last non-null `value` among the group's preceding rows."""

        def last_non_null(column: Column, window: WindowSpec) -> Column:
            return F.last(column, ignorenulls=True).over(_preceding_rows(window))

        last_value = F.max_by(value, F.when(value.isNotNull(), F.struct(*self.order)))
        return self._scan(df, {name: (value, last_value)}, last_non_null, F.coalesce)

    def with_next(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add `value` from the group's next row. `value` must not be null."""

        def lead(column: Column, window: WindowSpec) -> Column:
            return F.lead(column).over(window)

        first_value = F.min_by(value, F.struct(*self.order))
        return self._scan(df, {name: (value, first_value)}, lead, F.coalesce)

    def with_totals_before(self, df: DataFrame, **amounts: Column) -> DataFrame:
        """Add a per-group running total for each named amount, excluding the current row."""

        def running_sum(column: Column, window: WindowSpec) -> Column:
            return F.coalesce(F.sum(column).over(_preceding_rows(window)), F.lit(0))

        def add_offset(local_sum: Column, offset: Column) -> Column:
            return local_sum + F.coalesce(offset, F.lit(0))

        exprs = {name: (amount, F.sum(amount)) for name, amount in amounts.items()}
        return self._scan(df, exprs, running_sum, add_offset)

    def _scan(
        self,
        df: DataFrame,
        exprs: dict[str, tuple[Column, Column]],
        window_fn: Callable[[Column, WindowSpec], Column],
        combine_fn: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Apply `window_fn` within blocks and across their summaries, merging with `combine_fn`.

        `exprs` maps each output column to a row-level expression and a block-level aggregate.
        """
        if self.cuts is None:
            group_window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return df.withColumns(
                {
                    name: window_fn(expr, group_window)
                    for name, (expr, _) in exprs.items()
                }
            )

        block_window = Window.partitionBy(*self.keys, _BLOCK).orderBy(*self.order)
        block_id = F.struct(*self.keys, _BLOCK).alias("_block_id")
        within_block_df = self.cuts.with_block(df).select(
            "*",
            block_id,
            *(
                window_fn(expr, block_window).alias(f"_own_{n}")
                for n, (expr, _) in exprs.items()
            ),
        )
        summary_window = Window.partitionBy(*self.keys).orderBy(_BLOCK)
        cross_block_df = (
            self.cuts.with_block(df.filter(self.cuts.is_hot))
            .groupBy(*self.keys, _BLOCK)
            .agg(*(summary.alias(name) for name, (_, summary) in exprs.items()))
            .select(
                block_id,
                *(
                    window_fn(F.col(n), summary_window).alias(f"_carried_{n}")
                    for n in exprs
                ),
            )
        )
        partial_cols = {name: (f"_own_{name}", f"_carried_{name}") for name in exprs}
        return (
            within_block_df.join(F.broadcast(cross_block_df), "_block_id", "left")
            .withColumns(
                {
                    name: combine_fn(*map(F.col, pair))
                    for name, pair in partial_cols.items()
                }
            )
            .drop(
                _BLOCK,
                "_block_id",
                *(column for pair in partial_cols.values() for column in pair),
            )
        )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
