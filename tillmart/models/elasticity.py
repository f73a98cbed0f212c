"""Estimate price elasticity: how the quantity per sale responds to the unit price paid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.operators.sales import with_category

# Below this sum of squares, a category's prices have not varied enough to fit a slope.
_MIN_PRICE_VARIATION = 1e-6


def price_elasticity(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Regress log quantity on log unit price per category, with product fixed effects.

    Centred sums are additive across products, so one pass over the sales is enough.
    """
    log_price = F.ln(F.col("price").cast("double") / F.col("quantity"))
    product_stats = (
        sales.filter((F.col("quantity") > 0) & (F.col("price") > 0))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("sales"),
            F.regr_sxy(F.ln("quantity"), log_price).alias("products"),
            F.regr_sxx(F.ln("quantity"), log_price).alias("squares"),
        )
    )
    slope = F.when(
        F.sum("squares") >= _MIN_PRICE_VARIATION, F.sum("products") / F.sum("squares")
    )
    return (
        with_category(product_stats, products)
        .groupBy("category")
        .agg(
            F.sum("sales").alias("sale_count"),
            F.count("*").alias("product_count"),
            slope.alias("elasticity"),
        )
    )
