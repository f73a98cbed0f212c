"""Category and product reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmart.functions.clock import month_start
from tillmart.functions.money import TOTAL_TYPE, total
from tillmart.operators.ordered import GroupOrder
from tillmart.operators.sales import filter_dated_sales, filter_purchases, with_category
from tillmart.reports.months import recent_months_start
from tillmart.session import materialize


def top_categories(
    fact: DataFrame, products: DataFrame, months: int = 3, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` categories by distinct order count in the last `months` active months."""
    recent_sales = fact.filter(F.col("order_date") >= recent_months_start(fact, months))
    order_cols = [F.desc("total_order"), F.asc_nulls_last("category")]
    return (
        with_category(recent_sales, products)
        .groupBy("category")
        .agg(F.count_distinct("order_id").alias("total_order"))
        .orderBy(order_cols)
        .limit(top_n)
        .withColumn("rank_total_order", F.row_number().over(Window.orderBy(order_cols)))
        .orderBy("rank_total_order")
    )


def top_products(fact: DataFrame, products: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` products by revenue per month and category.

    Spark also applies the limit before the shuffle, so a large category does not cause task skew.
    """
    monthly_sales = (
        filter_dated_sales(fact)
        .groupBy(month_start("order_date").alias("month_start"), "product_id")
        .agg(total("price").alias("revenue"), F.sum("quantity").alias("units"))
    )
    window = Window.partitionBy("month_start", "category").orderBy(
        F.desc("revenue"), "product_id"
    )
    return (
        with_category(monthly_sales, products)
        .withColumn("product_rank", F.row_number().over(window))
        .filter(F.col("product_rank") <= top_n)
        .select(
            "month_start", "category", "product_rank", "product_id", "revenue", "units"
        )
    )


def abc_classes(fact: DataFrame, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Assign ABC classes based on the cumulative revenue share of higher-ranked products.

    Only products with positive revenue are included.
    """
    product_revenue = materialize(
        fact.groupBy("product_id")
        .agg(total("price").alias("revenue"))
        .filter(F.col("revenue") > 0)
        .withColumn("best_first", -F.col("revenue"))
    )
    ranked = GroupOrder.of(
        product_revenue, [], ["best_first", "product_id"]
    ).with_totals_before(
        product_revenue, products_ahead=F.lit(1), revenue_ahead=F.col("revenue")
    )
    preceding_total = F.col("revenue_ahead")
    grand_total = product_revenue.agg(total("revenue")).scalar()
    return ranked.select(
        "product_id",
        "revenue",
        (F.col("products_ahead") + 1).alias("product_rank"),
        (preceding_total + F.col("revenue"))
        .cast(TOTAL_TYPE)
        .alias("cumulative_revenue"),
        F.when(preceding_total * 100 < grand_total * a_percent, "A")
        .when(preceding_total * 100 < grand_total * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def unsold_products(
    fact: DataFrame, products: DataFrame, as_of: date, days: int = 90
) -> DataFrame:
    """Return current products with no purchases in the `days` days up to and including `as_of`."""
    last_sales = (
        filter_purchases(fact)
        .filter(F.col("order_date") <= as_of)
        .groupBy("product_id")
        .agg(F.max("order_date").alias("last_sold"))
    )
    return (
        products.select("product_id", "product_name", "category")
        .join(last_sales, "product_id", "left")
        .withColumn("idle_days", F.datediff(F.lit(as_of), "last_sold"))
        .filter(F.isnull("last_sold") | (F.col("idle_days") >= days))
    )
