"""Joins between a large, possibly skewed table and a lookup table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.operators.gathering import RangePartitioner
from tillmart.operators.rows import union_all
from tillmart.session import materialize_as_files, small_tasks

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 48

# Each block is a row of two numbers. This cap keeps a Bloom filter broadcastable at any key count.
_FILTER_BLOCKS = 2**19
_BITS_PER_KEY = 3

# Keys are ranked by row count on a log scale, with this many frequency levels per doubling.
_LEVELS_PER_DOUBLING = 16


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a lookup table with one or a few rows per key, tolerating skew in `rows`.

    Spark broadcasts `lookup_df` if its measured size is small, and otherwise splits skewed
    partitions across tasks.
    """
    return clear_partitioning(
        clear_partitioning(rows, keys).join(
            clear_partitioning(lookup_df, keys), list(keys), how
        ),
        keys,
    )


def clear_partitioning(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the same rows, hiding any partitioning by `keys` from the optimizer.

    AQE splits a skewed join only if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. An adjacent aggregate or join on the same keys
    would silently disable that. Wrapping each key in a no-op `least(key, key)` keeps it enabled.
    """
    return rows.withColumns({key: F.least(key, key) for key in keys})


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan `rows` and return whether their estimated size is within the broadcast limit."""
    (size_bytes,) = rows.agg(F.sum(_row_bytes(rows))).first()
    return (size_bytes or 0) <= BROADCAST_LIMIT_BYTES


def _row_bytes(rows: DataFrame) -> Column:
    row_text = F.concat_ws("", *(F.col(name).cast("string") for name in rows.columns))
    return F.octet_length(row_text) + _ROW_OVERHEAD_BYTES


def with_dimensions(
    rows: DataFrame,
    dimensions: Mapping[str, DataFrame],
    partition_by: str | RangePartitioner | None = None,
) -> DataFrame:
    """Left-join `rows` to dimension tables, minimizing the data shuffled.

    `dimensions` maps each join key to a table with one row per key. A dimension within the
    broadcast limit is broadcast whole. For a larger one, the most frequent keys are broadcast, up
    to that limit, and only rows with the remaining keys are shuffled.

    If `partition_by` is a column, the broadcast joins run after repartitioning, which keeps their
    columns out of the shuffle. If it is a `RangePartitioner`, all dimension values are added after
    repartitioning, and no join reshuffles the rows. If the session disables broadcasts, every join
    is a shuffle join. The inputs are read several times.
    """
    use_range_partitioner = isinstance(partition_by, RangePartitioner)

    def apply_partitioning(df: DataFrame) -> DataFrame:
        if use_range_partitioner:
            return partition_by.gather(df)
        return df.hint("rebalance", partition_by) if partition_by else df

    joined_df = rows
    if rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        for key, dim_df in dimensions.items():
            joined_df = lookup_join(joined_df, dim_df, [key])
        return apply_partitioning(joined_df)

    if use_range_partitioner:
        # Materialize to avoid computing each dimension twice: for its size and for the join.
        with small_tasks(rows.sparkSession):
            dimensions = {
                key: materialize_as_files(dim_df) for key, dim_df in dimensions.items()
            }
        joined_df = apply_partitioning(rows)
    broadcast_dims, shuffle_dims = _split_dimensions_by_usage(rows, dimensions)
    for key, dim_df in shuffle_dims.items():
        hot_keys_df = F.broadcast(broadcast_dims[key].select(key))
        dim_df = dim_df.withColumnsRenamed(
            {name: f"_{name}" for name in dim_df.drop(key).columns}
        )
        if use_range_partitioner:
            unmatched_df = rows.join(hot_keys_df, key, "left_anti")
            joined_df = partition_by.with_values(joined_df, unmatched_df, dim_df, key)
        else:
            shuffled_df = lookup_join(
                joined_df.join(hot_keys_df, key, "left_anti"), dim_df, [key]
            )
            joined_df = union_all(
                joined_df.join(hot_keys_df, key, "left_semi"), shuffled_df
            )
    if not use_range_partitioner:
        joined_df = apply_partitioning(joined_df)
    for key, dim_df in broadcast_dims.items():
        joined_df = joined_df.join(
            F.broadcast(clear_partitioning(dim_df, [key])), key, "left"
        )
    for name in (
        name
        for key, dim_df in shuffle_dims.items()
        for name in dim_df.drop(key).columns
    ):
        joined_df = joined_df.withColumn(name, F.coalesce(name, f"_{name}")).drop(
            f"_{name}"
        )
    return joined_df


def _split_dimensions_by_usage(
    rows: DataFrame, dimensions: Mapping[str, DataFrame]
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Split each dimension into a part to broadcast and any remaining keys that `rows` use."""
    size_dfs = (
        dim_df.select(F.lit(key).alias("key"), _row_bytes(dim_df).alias("bytes"))
        for key, dim_df in dimensions.items()
    )
    broadcast_dims = dict(dimensions)
    shuffle_dims = {}
    frequency_level = F.floor(F.log2("count") * _LEVELS_PER_DOUBLING).alias("_level")
    with small_tasks(rows.sparkSession):
        dim_sizes = dict(union_all(*size_dfs).groupBy("key").sum("bytes").collect())
        for key, dim_df in dimensions.items():
            if dim_sizes.get(key, 0) <= BROADCAST_LIMIT_BYTES:
                continue
            frequency_df = rows.groupBy(key).count().select(key, frequency_level)
            ranked_df = materialize_as_files(frequency_df.join(dim_df, key, "left"))
            level_sizes = (
                ranked_df.groupBy("_level").agg(F.sum(_row_bytes(dim_df))).collect()
            )
            remaining_bytes = BROADCAST_LIMIT_BYTES
            for level, size_bytes in sorted(level_sizes, reverse=True):
                if (remaining_bytes := remaining_bytes - size_bytes) < 0:
                    shuffle_dims[key] = ranked_df.filter(F.col("_level") <= level).drop(
                        "_level"
                    )
                    ranked_df = ranked_df.filter(F.col("_level") > level)
                    break
            broadcast_dims[key] = ranked_df.drop("_level")
    return broadcast_dims, shuffle_dims


def split_by_keys(rows: DataFrame, *key_dfs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches for a key in any of `key_dfs` and definite non-matches.

    Bloom filters avoid shuffling either part, so an update to a few keys only needs to shuffle
    the first. Key matching is null-safe.
    """
    joined_df, might_match = rows, F.lit(False)
    for index, keys_df in enumerate(key_dfs):
        block, mask = _get_bloom_block_and_mask(rows, keys_df)
        block_col = f"_block_{index}"
        bits_col = f"_bits_{index}"
        bloom_df = keys_df.groupBy(block.alias(block_col)).agg(
            F.bit_or(mask).alias(bits_col)
        )
        joined_df = joined_df.join(
            F.broadcast(bloom_df), block == F.col(block_col), "left"
        )
        might_match |= mask.bitwiseAND(F.zeroifnull(bits_col)) == mask
    return joined_df.filter(might_match).select(rows.columns), joined_df.filter(
        ~might_match
    ).select(rows.columns)


def prefilter_for_batch(
    batch_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter the much larger `existing_df` to a superset of the rows matching a key in `batch_df`.

    An outer or anti join from `batch_df` cannot broadcast it, and would shuffle every existing row
    for every batch. Existing rows are therefore filtered during the scan: by the batch's keys if
    they fit in a broadcast, and otherwise by a Bloom filter of them.
    """
    keys_df = batch_df.select(*keys)
    if not fits_broadcast(keys_df):
        return _apply_bloom_filter(existing_df, keys_df)
    return existing_df.join(F.broadcast(keys_df), list(keys), "left_semi")


def _apply_bloom_filter(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return all rows with a key in `keys_df`, plus some false positives.

    Each key sets a few bits within one 64-bit block. The false positive rate is about 2% at three
    million keys, 20% at ten million, and nearly 100% at fifty million.
    """
    block, mask = _get_bloom_block_and_mask(rows, keys_df)
    bloom_df = keys_df.groupBy(block.alias("_block")).agg(F.bit_or(mask).alias("_bits"))
    might_match = (block == bloom_df["_block"]) & (
        mask.bitwiseAND(bloom_df["_bits"]) == mask
    )
    return rows.join(F.broadcast(bloom_df), might_match, "left_semi")


def _get_bloom_block_and_mask(
    rows: DataFrame, keys_df: DataFrame
) -> tuple[Column, Column]:
    """Return the Bloom filter block index and bit mask for a key in either DataFrame."""
    # Cast to a common type, since equal values of different types can hash differently.
    common_schema = rows.select(keys_df.columns).union(keys_df).schema
    key_hash = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in common_schema)
    )
    block = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % _FILTER_BLOCKS
    bit_positions = (
        F.pmod(F.shiftright(key_hash, 6 * i), 64).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    return block, reduce(Column.bitwiseOR, bit_masks)


def exclude_existing_keys(
    batch_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join `batch_df` against the much larger `existing_df`, whose keys are unique."""
    return batch_df.join(
        prefilter_for_batch(batch_df, existing_df.select(*keys), keys),
        list(keys),
        "left_anti",
    )
