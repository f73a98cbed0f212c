"""Reports built on the SCD Type 2 history tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.functions.clock import month_start
from tillmart.functions.money import total
from tillmart.operators.as_of import AsOfLookup
from tillmart.operators.history import VERSION_ORDER, current_versions, version_order
from tillmart.operators.rows import last_per_key
from tillmart.operators.sales import filter_dated_sales, with_category
from tillmart.sources.customer_exports import TRACKED_COLUMNS


def fact_as_of(
    sales: DataFrame, customer_history: DataFrame, product_history: DataFrame
) -> DataFrame:
    """As-of join each sale to the customer and product versions valid at the time of sale."""
    sale_cols = ["transaction_type", "order_id", "sold_at", "price"]
    fact = sales.select(*sale_cols, "sold_local", "customer_id", "product_id")
    customer_lookup = AsOfLookup(
        fact, customer_history, "customer_id", "sold_at", ["name"]
    )
    product_cols = ["product_name", "category", "price"]
    product_lookup = AsOfLookup(
        fact, product_history, "product_id", "sold_local", product_cols
    )
    return product_lookup.attach(
        customer_lookup.attach(fact, "customer"), "product"
    ).select(
        *sale_cols,
        F.col("customer.record_id").alias("customer_record_id"),
        F.col("customer.name").alias("customer_name"),
        F.col("product.record_id").alias("product_record_id"),
        "product.product_name",
        "product.category",
        F.col("product.price").alias("list_price"),
    )


def monthly_catalog(
    product_history: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return a start-of-month catalog snapshot for each month that overlaps the date range."""
    months = F.sequence(
        month_start(F.lit(start_date)), F.lit(end_date), F.expr("interval 1 month")
    )
    snapshot_ts = F.col("month_start").cast("timestamp_ntz")
    valid_versions = (
        product_history.withColumn("month_start", F.explode(months))
        .filter(F.isnull("valid_from") | (F.col("valid_from") <= snapshot_ts))
        .filter(F.isnull("valid_to") | (snapshot_ts < F.col("valid_to")))
        .drop("valid_to")
    )
    return last_per_key(
        valid_versions, ["month_start", "product_id"], VERSION_ORDER
    ).select(
        "month_start", "product_id", "record_id", "product_name", "category", "price"
    )


def change_log(customer_history: DataFrame) -> DataFrame:
    """Return one row per tracked field that changed between consecutive customer versions."""
    ordering = version_order(customer_history, "customer_id")
    comparisons = [
        F.struct(
            F.lit(name).alias("field"),
            F.col("before")[name].alias("old_value"),
            F.col(name).alias("new_value"),
        )
        for name in TRACKED_COLUMNS
    ]
    return (
        ordering.with_previous(customer_history, "before", F.struct(*TRACKED_COLUMNS))
        .withColumnRenamed("valid_from", "changed_at")
        .select(
            "customer_id", "record_id", "changed_at", F.inline(F.array(*comparisons))
        )
        .filter(F.col("old_value") != F.col("new_value"))
    )


def category_restatement(sales: DataFrame, product_history: DataFrame) -> DataFrame:
    """Aggregate yearly revenue by product category at the time of sale and current category."""
    fact = filter_dated_sales(sales).select(
        "product_id", "order_date", "sold_local", "price"
    )
    category_lookup = AsOfLookup(
        fact, product_history, "product_id", "sold_local", ["category"]
    )
    per_product = (
        category_lookup.attach(fact, "then")
        .withColumns(
            {"year_": F.year("order_date"), "category_then": F.col("then.category")}
        )
        .groupBy("year_", "category_then", "product_id")
        .agg(F.count("*").alias("sales"), F.sum("price").alias("amount"))
    )
    return (
        with_category(
            per_product, current_versions(product_history, "product_id", "category")
        )
        .groupBy("year_", "category_then", F.col("category").alias("category_now"))
        .agg(F.sum("sales").alias("sale_count"), total("amount").alias("revenue"))
    )
