"""Entry points that run each report on a folder of input tables.

No report needs the fact table's name columns, so they use the unioned sales and skip the
dimension joins.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillmart.reports import (
    baskets,
    customers,
    estimates,
    history,
    months,
    products,
    revenue,
)
from tillmart.schemas import CUSTOMER_HISTORY, OFFLINE_SALES, PRODUCT_HISTORY
from tillmart.sources.inputs import Inputs
from tillmart.storage.warehouse import Warehouse


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue by month, channel and store."""
    return revenue.monthly_revenue(Inputs(spark, folder).sales())


def active_months(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the months that have sales, newest first."""
    return months.active_months(Inputs(spark, folder).sales())


def top_categories_recent(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five categories by order count in the last three active months."""
    inputs = Inputs(spark, folder)
    return products.top_categories(inputs.sales(), inputs.products("category"))


def new_customer_spend_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Return lifetime spend and tier for customers acquired in the last six active months."""
    return customers.new_customer_spend_tiers(Inputs(spark, folder).sales())


def first_sale_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's first sale across both channels."""
    return customers.first_sales(Inputs(spark, folder).sales())


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up revenue by year, month, channel and store, with subtotals and a grand total."""
    return revenue.revenue_rollup(Inputs(spark, folder).sales())


def store_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth in monthly revenue per store."""
    return revenue.revenue_growth(Inputs(spark, folder).sales())


def rolling_store_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute zero-filled daily revenue per store with 7-day, 28-day and month-to-date totals."""
    return revenue.rolling_revenue(Inputs(spark, folder).sales())


def unusual_store_days(spark: SparkSession, folder: str) -> DataFrame:
    """Detect daily revenue outliers relative to the store's median for that year and weekday."""
    return revenue.detect_revenue_outliers(Inputs(spark, folder).sales())


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three products by revenue per month and category."""
    inputs = Inputs(spark, folder)
    return products.top_products(inputs.sales(), inputs.products("category"))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return products.abc_classes(Inputs(spark, folder).sales())


def unsold_products(
    spark: SparkSession, folder: str, as_of: date = date(2024, 12, 31)
) -> DataFrame:
    """Return current products not sold in the 90 days up to `as_of`, including those never sold."""
    inputs = Inputs(spark, folder)
    catalog = inputs.products("product_name", "category")
    return products.unsold_products(inputs.sales(), catalog, as_of)


def basket_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return product pairs found in at least three store baskets, with confidence and lift."""
    return baskets.product_pairs(Inputs(spark, folder).read(OFFLINE_SALES))


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return frequent itemsets of any size from store baskets."""
    return baskets.product_sets(Inputs(spark, folder).read(OFFLINE_SALES))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first sale."""
    return customers.cohort_retention(Inputs(spark, folder).sales())


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(Inputs(spark, folder).sales())


def channel_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Segment monthly customers and revenue by channel usage."""
    return customers.channel_overlap(Inputs(spark, folder).sales())


def spend_tier_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize quarter-over-quarter customer transitions between spend tiers."""
    return customers.tier_migration(Inputs(spark, folder).sales())


def fact_sales_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each sale to the customer and product versions valid at the time of sale."""
    inputs = Inputs(spark, folder)
    return history.fact_as_of(
        inputs.sales(), inputs.read(CUSTOMER_HISTORY), inputs.read(PRODUCT_HISTORY)
    )


def catalog_at_month_starts(
    spark: SparkSession,
    folder: str,
    first: date = date(2023, 1, 1),
    last: date = date(2025, 1, 1),
) -> DataFrame:
    """Return a snapshot of the product dimension at the start of each month."""
    return history.monthly_catalog(
        Inputs(spark, folder).read(PRODUCT_HISTORY), first, last
    )


def customer_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return field-level changes in the customer history, with old and new values."""
    return history.change_log(Inputs(spark, folder).read(CUSTOMER_HISTORY))


def category_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Report how revenue shifts between categories when restated using the current catalog."""
    inputs = Inputs(spark, folder)
    return history.category_restatement(inputs.sales(), inputs.read(PRODUCT_HISTORY))


def approx_category_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct orders and customers per month and category."""
    inputs = Inputs(spark, folder)
    return estimates.category_orders(inputs.sales(), inputs.products("category"))


def approx_rolling_customers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate rolling 7-day and 30-day distinct customers."""
    sketches = estimates.daily_customer_sketches(Inputs(spark, folder).sales())
    stored_sketches = Warehouse.at(spark, output).write(
        estimates.DAILY_CUSTOMERS, sketches
    )
    return estimates.rolling_customers(stored_sketches)


def approx_spend_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly spend quantiles to check whether the tier thresholds are still suitable."""
    return estimates.spend_quantiles(Inputs(spark, folder).sales())


def approx_frequent_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer, product and store keys that appear in at least 1% of sales rows."""
    key_cols = ["customer_id", "product_id", "store_id"]
    frequent_keys = estimates.frequent_values(Inputs(spark, folder).sales(), key_cols)
    return frequent_keys.withColumnRenamed("count", "approx_sales")
