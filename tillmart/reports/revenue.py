"""Revenue reports by period, channel and store.

All window functions run over daily or monthly store aggregates rather than individual sales, so
window partition size is bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmart.functions.clock import month_start
from tillmart.functions.money import TOTAL_TYPE, total
from tillmart.operators.sales import filter_dated_sales

STORE_KEY = ("transaction_type", "store_id")

_ROLLUP_LEVELS = ("year_", "month_", *STORE_KEY)


def _with_year_and_month(fact: DataFrame) -> DataFrame:
    return fact.withColumns(
        {"year_": F.year("order_date"), "month_": F.month("order_date")}
    )


def _daily_store_revenue(fact: DataFrame) -> DataFrame:
    return (
        filter_dated_sales(fact)
        .groupBy(*STORE_KEY, "order_date")
        .agg(total("price").alias("revenue"))
    )


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Aggregate revenue by month, channel and store, sorted oldest first with null dates last."""
    return (
        _with_year_and_month(fact)
        .groupBy(*_ROLLUP_LEVELS)
        .agg(total("price").alias("total_revenue"))
        .orderBy(F.asc_nulls_last("year_"), F.asc_nulls_last("month_"))
    )


def revenue_rollup(fact: DataFrame) -> DataFrame:
    """Roll up sale counts, distinct customers and revenue from store level to the grand total.

    `depth` is the number of grouping keys at each level.
    """
    # Pre-aggregate per customer so the rollup does not expand every sale into five rows.
    per_customer = (
        _with_year_and_month(fact)
        .groupBy(*_ROLLUP_LEVELS, "customer_id")
        .agg(F.count("*").alias("sales"), F.sum("price").alias("spend"))
    )
    return (
        per_customer.rollup(*_ROLLUP_LEVELS)
        .agg(
            (len(_ROLLUP_LEVELS) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("sales").alias("sale_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            total("spend").alias("total_revenue"),
        )
        .select(
            "depth", *_ROLLUP_LEVELS, "sale_count", "customer_count", "total_revenue"
        )
    )


def revenue_growth(fact: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year growth in monthly revenue per store."""
    monthly_groups = filter_dated_sales(fact).groupBy(
        *STORE_KEY, month_start("order_date").alias("month_start")
    )
    month_index = F.year("month_start") * 12 + F.month("month_start")
    store_window = Window.partitionBy(*STORE_KEY).orderBy(month_index)

    def lag_revenue(months: int) -> Column:
        return F.max("revenue").over(store_window.rangeBetween(-months, -months))

    def compute_growth_rate(baseline: Column) -> Column:
        return F.when(
            baseline > 0, (F.col("revenue") - baseline) / baseline.cast("double")
        )

    return (
        monthly_groups.agg(total("price").alias("revenue"))
        .withColumns(
            {"previous_month": lag_revenue(1), "previous_year": lag_revenue(12)}
        )
        .withColumn("month_growth", compute_growth_rate(F.col("previous_month")))
        .withColumn("year_growth", compute_growth_rate(F.col("previous_year")))
    )


def rolling_revenue(fact: DataFrame) -> DataFrame:
    """Compute zero-filled daily revenue per store with 7-day, 28-day and month-to-date totals."""
    store_window = Window.partitionBy(*STORE_KEY).orderBy("order_date")
    next_sale_date = F.lead("order_date").over(store_window)
    days_covered = F.coalesce(F.datediff(next_sale_date, "order_date"), F.lit(1))
    daily_revenue = (
        _daily_store_revenue(fact)
        .withColumn("days_covered", days_covered)
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.col("days_covered") - 1))
        )
        .select(
            *STORE_KEY,
            F.date_add("order_date", F.col("offset")).alias("order_date"),
            F.when(F.col("offset") == 0, F.col("revenue"))
            .otherwise(0)
            .alias("revenue"),
        )
    )
    mtd_window = Window.partitionBy(*STORE_KEY, month_start("order_date")).orderBy(
        "order_date"
    )
    windows = {
        "revenue_7d": store_window.rowsBetween(-6, 0),
        "revenue_28d": store_window.rowsBetween(-27, 0),
        "revenue_mtd": mtd_window,
    }
    return daily_revenue.withColumns(
        {
            name: F.sum("revenue").over(window).cast(TOTAL_TYPE)
            for name, window in windows.items()
        }
    )


def detect_revenue_outliers(
    fact: DataFrame, mad_threshold: int = 5, min_days: int = 8
) -> DataFrame:
    """Detect daily revenue outliers using the median absolute deviation (MAD).

    An outlier is more than `mad_threshold` MADs from the median for its store, year and weekday.
    """
    weekday_window = Window.partitionBy(*STORE_KEY, "year", "weekday")

    def lower_median(value: Column) -> Column:
        """Return the lower median, which is exact for decimals, unlike the built-in percentiles.

        Collecting the values is safe because each window partition has at most 53 rows.
        """
        median_index = F.floor((F.col("days") - 1) / 2).cast("int")
        return F.get(
            F.sort_array(F.collect_list(value).over(weekday_window)), median_index
        )

    deviation = F.abs(F.col("revenue") - F.col("usual"))
    mad = F.col("spread")
    return (
        _daily_store_revenue(fact)
        .withColumns({"year": F.year("order_date"), "weekday": F.weekday("order_date")})
        .withColumn("days", F.count("*").over(weekday_window))
        .withColumn("usual", lower_median(F.col("revenue")))
        .withColumn("spread", lower_median(deviation).cast(TOTAL_TYPE))
        .filter(
            (F.col("days") >= min_days) & (mad > 0) & (deviation > mad * mad_threshold)
        )
        .select(*STORE_KEY, "order_date", "revenue", "usual", "spread")
    )
