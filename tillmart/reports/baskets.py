"""Market basket analysis. A basket is one customer's purchases in one store on one day."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.operators.itemsets import frequent_pairs, frequent_sets
from tillmart.operators.joins import lookup_join
from tillmart.session import materialize


def _basket_contents(offline_sales: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct (basket, item) rows and the total number of baskets."""
    basket_key = F.struct("store_id", "customer_id", "transaction_date").alias("basket")
    basket_items = materialize(
        offline_sales.filter((F.col("quantity") > 0) & F.isnotnull("transaction_date"))
        .select(basket_key, F.col("product_id").alias("item"))
        .distinct()
    )
    return basket_items, basket_items.select("basket").distinct().count()


def product_pairs(offline_sales: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return frequent product pairs with the confidence and lift of the association rule a -> b."""
    basket_items, basket_count = _basket_contents(offline_sales)
    supports = basket_items.groupBy("item").count()
    pairs = frequent_pairs(basket_items, min_baskets)
    for side in "ab":
        pairs = lookup_join(
            pairs, supports.toDF(f"item_{side}", f"baskets_{side}"), [f"item_{side}"]
        )
    confidence = F.col("baskets") / F.col("baskets_a")
    return pairs.select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        "baskets",
        confidence.alias("confidence"),
        (confidence * basket_count / F.col("baskets_b")).alias("lift"),
    )


def product_sets(
    offline_sales: DataFrame,
    min_support: Fraction = Fraction(1, 1000),
    min_baskets: int = 5,
) -> DataFrame:
    """Return frequent itemsets of any size that meet both `min_support` and `min_baskets`."""
    basket_items, basket_count = _basket_contents(offline_sales)
    min_support_count = max(min_baskets, math.ceil(min_support * basket_count))
    return frequent_sets(basket_items, min_support_count).select(
        F.col("items").alias("products"), F.size("items").alias("set_size"), "baskets"
    )
