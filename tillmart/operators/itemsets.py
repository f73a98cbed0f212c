"""Frequent pair and itemset mining with exact support counts.

Both public functions take distinct (`basket`, `item`) rows and read them several times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.operators.joins import lookup_join
from tillmart.operators.rows import union_all
from tillmart.session import (
    materialize,
    materialize_as_files,
    run_concurrently,
    shuffle_partitions,
)

ITEMS_PER_SLICE = 128
# Each basket excluded from pair generation uses one bit of a 64-bit mask.
_MAX_OVERSIZED_BASKETS = 64


def _explode_with_suffix(items_col: str) -> tuple[Column, Column]:
    """Return expressions for each exploded `item` of a sorted array and the suffix after it."""
    suffix = F.slice(items_col, F.col("index") + 2, F.size(items_col))
    return F.posexplode(items_col).alias("index", "item"), suffix


def frequent_pairs(
    basket_items: DataFrame, min_support: int, items_per_slice: int = ITEMS_PER_SLICE
) -> DataFrame:
    """Return pairs `item_a` < `item_b` whose support count, `baskets`, is at least `min_support`.

    Infrequent items are pruned first. The rest are integer-encoded to reduce shuffle size, since
    pairs far outnumber the input rows.
    """
    frequent_items = (
        basket_items.groupBy("item").count().filter(F.col("count") >= min_support)
    )
    indexed_items = frequent_items.select(
        "item", F.monotonically_increasing_id().alias("code")
    )
    large_basket_sizes = (
        basket_items.groupBy("basket").count().filter(F.col("count") > items_per_slice)
    )
    item_codes, large_baskets = run_concurrently(
        basket_items.sparkSession,
        lambda: materialize_as_files(indexed_items),
        lambda: materialize(large_basket_sizes),
    )
    encoded_items = lookup_join(basket_items, item_codes, ["item"], "inner").select(
        "basket", F.col("code").alias("item")
    )
    pairs = _count_cooccurrences(
        encoded_items, large_baskets, min_support, items_per_slice
    )
    pairs = pairs.filter(F.col("baskets") >= min_support)
    for side in "ab":
        pairs = lookup_join(
            pairs, item_codes.toDF(side, f"item_{side}"), [f"item_{side}"]
        )
    return pairs.select(
        F.least("a", "b").alias("item_a"),
        F.greatest("a", "b").alias("item_b"),
        "baskets",
    )


def _count_cooccurrences(
    basket_items: DataFrame,
    large_baskets: DataFrame,
    min_support: int,
    items_per_slice: int,
) -> DataFrame:
    """Count `baskets` per candidate pair, including every pair that reaches `min_support`.

    Pair generation is quadratic in basket size, so `large_baskets` get two exact optimizations.
    A frequent pair must occur outside any `min_support - 1` baskets, so up to that many of the
    largest skip pair generation and only add to the counts of pairs found elsewhere. The rest are
    split into slices, and the slice pairs are hash-partitioned across tasks.
    """
    if large_baskets.isEmpty():
        return _count_pairs(_generate_small_basket_pairs(basket_items))

    oversized_baskets = large_baskets.orderBy(F.desc("count"), "basket").limit(
        min(min_support - 1, _MAX_OVERSIZED_BASKETS)
    )
    basket_bit = F.expr("shiftleft(1L, row_number() over (order by basket) - 1)")
    oversized_baskets = oversized_baskets.select("basket", basket_bit.alias("bit"))
    items_to_slice = lookup_join(
        basket_items,
        large_baskets.join(oversized_baskets, "basket", "left_anti"),
        ["basket"],
        "inner",
    )
    pairs = _count_pairs(
        union_all(
            _generate_small_basket_pairs(
                lookup_join(basket_items, large_baskets, ["basket"], "left_anti")
            ),
            _generate_large_basket_pairs(items_to_slice, items_per_slice),
        )
    )
    item_bitmasks = (
        basket_items.join(F.broadcast(oversized_baskets), "basket")
        .groupBy("item")
        .agg(F.bit_or("bit"))
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            item_bitmasks.toDF(f"item_{side}", f"giants_{side}"),
            [f"item_{side}"],
        )
    oversized_support = F.zeroifnull(
        F.bit_count(F.col("giants_a").bitwiseAND(F.col("giants_b")))
    )
    return pairs.select(
        "item_a", "item_b", (F.col("baskets") + oversized_support).alias("baskets")
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("baskets"))


def _generate_small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    exploded_item, suffix = _explode_with_suffix("items")
    return (
        basket_items.groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .select("items", exploded_item)
        .select(F.col("item").alias("item_a"), F.explode(suffix).alias("item_b"))
    )


def _generate_large_basket_pairs(
    basket_items: DataFrame, items_per_slice: int
) -> DataFrame:
    """Generate item pairs with a self-join per ordered slice pair. `count` is the basket size."""
    num_slices = F.ceil(F.col("count") / items_per_slice)
    replicated = basket_items.select(
        "basket",
        "item",
        F.pmod(F.xxhash64("item"), num_slices),
        F.explode(F.sequence(F.lit(0), num_slices - 1)),
    )
    join_keys = ["basket", "slice_a", "slice_b"]
    num_partitions = shuffle_partitions(basket_items.sparkSession)
    left = replicated.toDF("basket", "item_a", "slice_a", "slice_b").repartition(
        num_partitions, *join_keys
    )
    right = replicated.toDF("basket", "item_b", "slice_b", "slice_a").repartition(
        num_partitions, *join_keys
    )
    pairs = left.join(right.hint("merge"), join_keys).filter(
        F.col("item_a") < F.col("item_b")
    )
    return pairs.select("item_a", "item_b")


def frequent_sets(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return sorted `items` arrays whose support count, `baskets`, is at least `min_support`.

    Itemsets grow by one item per pass. Each basket is projected to a frequent prefix and the later
    items that extend it to a frequent itemset; identical projections merge into one weighted row.
    Infrequent items are pruned first, so row size is bounded by the number of frequent items.
    MLlib's FP-growth is unsuitable because one long basket overflows its recursive tree's stack.
    """
    frequent_items = materialize(
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_support)
    )
    itemsets_by_size = [
        frequent_items.select(F.array("item").alias("items"), "baskets")
    ]
    projections = (
        lookup_join(basket_items, frequent_items, ["item"], "left_semi")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("rest"))
        .select(F.slice("rest", 1, 0).alias("items"), "rest", F.lit(1).alias("baskets"))
    )
    exploded_item, suffix = _explode_with_suffix("rest")
    extended_itemset = F.array_append("items", F.col("item")).alias("items")
    support = F.sum("baskets")
    while True:
        grouped = projections.filter(F.size("rest") > 1).groupBy("items", "rest")
        candidates = (
            materialize_as_files(grouped.agg(support.alias("baskets")))
            .select("*", exploded_item)
            .select(extended_itemset, suffix.alias("rest"), "baskets")
        )
        extensions = materialize(
            candidates.select("items", F.explode("rest").alias("item"), "baskets")
            .groupBy("items", "item")
            .agg(support.alias("baskets"))
            .filter(F.col("baskets") >= min_support)
        )
        itemsets_by_size.append(extensions.select(extended_itemset, "baskets"))
        extendable_prefixes = (
            extensions.groupBy("items")
            .agg(F.collect_list("item").alias("onward"))
            .filter(F.size("onward") > 1)
        )
        if extendable_prefixes.isEmpty():
            return union_all(*itemsets_by_size)
        projections = lookup_join(
            candidates, extendable_prefixes, ["items"], "inner"
        ).select("items", F.array_intersect("rest", "onward").alias("rest"), "baskets")
