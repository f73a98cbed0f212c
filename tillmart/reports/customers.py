"""Customer reports.

Each report first aggregates sales to one row per customer, or per customer and period, so that
shared guest and walk-in accounts do not cause shuffle skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmart.functions.clock import month_start
from tillmart.functions.money import DIFFERENCE_TYPE, TOTAL_TYPE, SpendTiers, total
from tillmart.operators.joins import lookup_join
from tillmart.operators.ordered import GroupOrder
from tillmart.operators.rows import first_per_key
from tillmart.operators.sales import OFFLINE, ONLINE, filter_dated_sales
from tillmart.reports.months import recent_months_start
from tillmart.session import materialize


def first_sales(fact: DataFrame) -> DataFrame:
    """Return each customer's earliest sale, ordering null dates last."""
    order_cols = ["order_date", "transaction_type", "order_id"]
    sales = fact.select("customer_id", *order_cols, "store_id", "product_id", "price")
    return first_per_key(sales, ["customer_id"], [F.isnull("order_date"), *order_cols])


def new_customer_spend_tiers(
    fact: DataFrame, months: int = 6, tiers: SpendTiers = SpendTiers()
) -> DataFrame:
    """Return lifetime spend and tier for customers acquired in the last `months` active months."""
    return (
        fact.groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_date"),
            total("price").alias("total_purchase"),
        )
        .filter(F.col("first_date") >= recent_months_start(fact, months))
        .withColumn("purchase_category", tiers.of(F.col("total_purchase")))
        .drop("first_date")
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by month of first sale."""
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    # Every member is active in the cohort's first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        filter_dated_sales(fact)
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.sum("price").alias("spend"))
        .withColumn("cohort_month", cohort_month)
        .withColumn(
            "month_offset", F.months_between("month", "cohort_month").cast("int")
        )
        .groupBy("cohort_month", "month_offset")
        .agg(F.count("*").alias("active_customers"), total("spend").alias("revenue"))
        .select(
            "cohort_month",
            "month_offset",
            cohort_size.alias("cohort_size"),
            "active_customers",
            (F.col("active_customers") / cohort_size).alias("retention"),
            "revenue",
        )
    )


def compute_rfm_metrics(fact: DataFrame) -> DataFrame:
    """Compute recency, frequency (distinct sale dates) and total spend per customer.

    Recency is the number of days from the customer's last sale to the latest sale in `fact`.
    """
    customers = materialize(
        filter_dated_sales(fact)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_date"),
            F.count_distinct("order_date").alias("purchase_days"),
            total("price").alias("spend"),
        )
    )
    (reference_date,) = customers.agg(F.max("last_date")).first()
    recency_days = F.datediff(F.lit(reference_date), "last_date").alias("recency_days")
    return customers.select("customer_id", recency_days, "purchase_days", "spend")


def rfm_scores(fact: DataFrame) -> DataFrame:
    """Assign exact RFM quintile scores (1-5) based on the fraction of customers ranked lower."""
    rfm_metrics = compute_rfm_metrics(fact)
    metric_exprs = {
        "r_score": (-F.col("recency_days")).cast(TOTAL_TYPE),
        "f_score": F.col("purchase_days").cast(TOTAL_TYPE),
        "m_score": F.col("spend"),
    }
    value_counts = materialize(
        rfm_metrics.withColumns(metric_exprs)
        .unpivot([], list(metric_exprs), "measure", "merit")
        .groupBy("measure", "merit")
        .count()
    )
    ranked = GroupOrder.of(value_counts, ["measure"], ["merit"]).with_totals_before(
        value_counts, worse=F.col("count")
    )
    score = F.expr(f"1 + (5 * worse) div {max(rfm_metrics.count(), 1)}").cast("int")
    scores = materialize(ranked.select("measure", "merit", score.alias("score")))

    scored = rfm_metrics
    for name, metric_expr in metric_exprs.items():
        lookup = scores.filter(F.col("measure") == name).select(
            "merit", F.col("score").alias(name)
        )
        scored = lookup_join(scored.withColumn("merit", metric_expr), lookup, ["merit"])
    return scored.select(*rfm_metrics.columns, *metric_exprs)


def channel_overlap(fact: DataFrame) -> DataFrame:
    """Segment monthly customers and revenue by channel usage: online only, offline only or both."""

    def sum_channel_spend(channel: str) -> Column:
        return F.sum(F.when(F.col("transaction_type") == channel, F.col("price")))

    channel_use = (
        F.when(F.isnull("offline"), "online_only")
        .when(F.isnull("online"), "offline_only")
        .otherwise("both")
    )
    return (
        filter_dated_sales(fact)
        .groupBy(month_start("order_date").alias("month_start"), "customer_id")
        .agg(
            sum_channel_spend(ONLINE).alias("online"),
            sum_channel_spend(OFFLINE).alias("offline"),
        )
        .groupBy("month_start", channel_use.alias("channel_use"))
        .agg(
            F.count("*").alias("customer_count"),
            total("online").alias("online_revenue"),
            total("offline").alias("offline_revenue"),
        )
    )


def tier_migration(fact: DataFrame, tiers: SpendTiers = SpendTiers()) -> DataFrame:
    """Compute the customer count and spend change for each quarter-over-quarter tier transition."""
    quarter = F.trunc("order_date", "quarter")
    first, last = fact.agg(F.min(quarter), F.max(quarter)).first()
    quarterly_spend = (
        filter_dated_sales(fact)
        .groupBy("customer_id", quarter.alias("quarter"))
        .agg(total("price"))
    )

    # Spend is "after" in its own quarter's transition (offset 0), "before" in the next (offset 1).
    def get_spend_at_offset(quarter_offset: int) -> Column:
        return F.max(F.when(F.col("quarters_on") == quarter_offset, F.col("spend")))

    transitions = (
        quarterly_spend.toDF("customer_id", "quarter", "spend")
        .withColumn("quarters_on", F.explode(F.lit([0, 1])))
        .withColumn("quarter_start", F.add_months("quarter", 3 * F.col("quarters_on")))
        .filter(
            (F.col("quarter_start") > F.lit(first))
            & (F.col("quarter_start") <= F.lit(last))
        )
        .groupBy("customer_id", "quarter_start")
        .agg(
            get_spend_at_offset(1).alias("before"),
            get_spend_at_offset(0).alias("after"),
        )
    )
    from_tier = F.coalesce(tiers.of(F.col("before")), F.lit("None")).alias("from_tier")
    to_tier = F.coalesce(tiers.of(F.col("after")), F.lit("None")).alias("to_tier")
    return transitions.groupBy("quarter_start", from_tier, to_tier).agg(
        F.count("*").alias("customer_count"),
        (total("after") - total("before")).cast(DIFFERENCE_TYPE).alias("spend_change"),
    )
