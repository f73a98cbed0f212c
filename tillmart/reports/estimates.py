"""Approximate aggregations that shuffle bounded-size sketches instead of one row per value."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions.clock import month_start
from tillmart.functions.money import total
from tillmart.operators.sales import filter_dated_sales, with_category
from tillmart.schemas import TableSpec

# 2**14 registers: at most 8 KB per sketch, for a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of approximate quantiles is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000

_FREQUENCY_BUCKETS = 4_096

DAILY_CUSTOMERS = TableSpec(
    "daily_customer_sketches",
    "transaction_type string, order_date date, sale_count bigint, customers binary",
    key=("transaction_type", "order_date"),
)


def _sketch(column: str) -> Column:
    """Build a HyperLogLog sketch, hashing values first so that empty strings are not skipped."""
    return F.hll_sketch_agg(F.xxhash64(column), _SKETCH_BITS)


def category_orders(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Compute exact revenue and estimate distinct orders and customers per month and category."""
    return (
        with_category(fact, products)
        .groupBy(month_start("order_date").alias("month_start"), "category")
        .agg(
            total("price").alias("revenue"),
            F.hll_sketch_estimate(_sketch("order_id")).alias("approx_orders"),
            F.hll_sketch_estimate(_sketch("customer_id")).alias("approx_customers"),
        )
    )


def daily_customer_sketches(fact: DataFrame) -> DataFrame:
    """Build the `DAILY_CUSTOMERS` rows: one mergeable customer sketch per channel and day."""
    return (
        filter_dated_sales(fact)
        .groupBy(*DAILY_CUSTOMERS.key)
        .agg(
            F.count("*").alias("sale_count"), _sketch("customer_id").alias("customers")
        )
    )


def customers_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Merge sketches over an inclusive date range to estimate distinct customers per channel."""
    return (
        sketches.filter(F.col("order_date").between(start_date, end_date))
        .groupBy("transaction_type")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"))
    )


def rolling_customers(
    sketches: DataFrame, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Estimate distinct customers over each trailing window, per channel and sale date."""
    age = F.col("age")

    def estimate_customers(days: int) -> Column:
        merged_sketch = F.hll_union_agg(F.when(age < days, F.col("customers")))
        return F.hll_sketch_estimate(merged_sketch).alias(f"customers_{days}d")

    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy("transaction_type", F.date_add("order_date", age).alias("order_date"))
        .agg(
            F.max(F.when(age == 0, F.col("sale_count"))).alias("sale_count"),
            *map(estimate_customers, window_days),
        )
        .filter(F.isnotnull("sale_count"))
    )


def spend_quantiles(
    fact: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate quantiles of customer spend for each month."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        filter_dated_sales(fact)
        .groupBy(month_start("order_date").alias("month_start"), "customer_id")
        .agg(total("price").alias("spend"))
        .groupBy("month_start")
        .agg(
            F.count("*").alias("customer_count"),
            F.percentile_approx("spend", probabilities, _QUANTILE_ACCURACY).alias(
                "spend"
            ),
        )
        .withColumn("pct", F.lit(list(percentiles)))
        .select("month_start", "customer_count", F.inline(F.arrays_zip("pct", "spend")))
        .select("month_start", "pct", "customer_count", "spend")
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_percent: int = 1
) -> DataFrame:
    """Count each string column's heavy hitters: values in at least `min_percent`% of the rows.

    The first pass counts rows per hash bucket. A frequent value must fall in a frequent bucket,
    and a column has at most 100 / `min_percent` of those, so the second pass only counts a small
    set of candidate values.
    """
    unpivoted = df.unpivot([], list(columns), "column_name", "key_value").withColumn(
        "bucket", F.pmod(F.xxhash64("key_value"), _FREQUENCY_BUCKETS)
    )
    is_frequent = F.col("count") * 100 >= df.count() * min_percent
    frequent_buckets = (
        unpivoted.groupBy("column_name", "bucket").count().filter(is_frequent)
    )
    return (
        unpivoted.join(
            F.broadcast(frequent_buckets), ["column_name", "bucket"], "left_semi"
        )
        .groupBy("column_name", "key_value")
        .count()
        .filter(is_frequent)
    )
