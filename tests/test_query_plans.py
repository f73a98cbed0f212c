"""Check that query plans use the pruning, pushdown and skew handling needed at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.interference import session_settings
from tillmart.operators.joins import lookup_join
from tillmart.operators.ordered import GroupOrder
from tillmart.operators.sales import build_sales_fact
from tillmart.plans.fact import publish_fact
from tillmart.plans.queries import default_window_sales
from tillmart.quality.queries import store_audit_sample
from tillmart.reports import queries
from tillmart.reports.products import top_categories
from tillmart.sources.inputs import Inputs

# Thresholds under which a few thousand rows count as too large to broadcast and as skewed.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}

SKEW_JOIN_PATTERN = r"\(\d+\) SortMergeJoin\(skew=true\)"


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def test_fact_uses_skew_join_for_both_dimensions(spark, small_tables, plan_of):
    inputs = Inputs(spark, small_tables)
    id_col = F.col("id")
    sales_df = spark.range(60_000).select(
        F.md5(id_col.cast("string")).alias("order_id"),
        F.when(id_col % 3 == 0, 0)
        .otherwise(id_col)
        .cast("string")
        .alias("customer_id"),
        F.when(id_col % 3 == 1, 0).otherwise(id_col).cast("string").alias("product_id"),
        *(F.lit(None).alias(name) for name in ("quantity", "price", "order_date")),
        *(F.lit("").alias(name) for name in ("transaction_type", "store_id")),
    )
    with session_settings(spark, LARGE_DATA_CONF):
        fact_df = build_sales_fact(
            sales_df, inputs.customers("name"), inputs.products("product_name")
        )
        assert len(fact_df.collect()) == 60_000
    assert len(re.findall(SKEW_JOIN_PATTERN, plan_of(fact_df))) == 2


def test_customer_filter_is_pushed_down_to_both_sales_scans(
    spark, small_tables, plan_of
):
    fact_df = (
        Inputs(spark, small_tables).fact_sources().fact().filter("customer_id = 'C7'")
    )
    assert plan_of(fact_df).count("EqualTo(customer_id,C7)") == 2


def test_aggregate_on_join_key_does_not_prevent_skew_join(spark, plan_of):
    id_col = F.col("id")
    df = spark.range(60_000).withColumn(
        "key", F.when(id_col % 3 == 0, 0).otherwise(id_col)
    )
    with session_settings(spark, LARGE_DATA_CONF):
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 60_000
    assert re.search(SKEW_JOIN_PATTERN, plan_of(joined_df))


def test_skewed_group_can_be_split_across_thousands_of_partitions(spark):
    df = spark.range(200_000)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "4000"}):
        order = GroupOrder.of(df, [], ["id"])
    assert order.cuts.count > 8_000
    assert (
        order.with_totals_before(df, earlier=F.lit(1)).filter("earlier = id").count()
        == 200_000
    )


def test_date_range_is_pushed_down_to_both_sales_scans(spark, small_tables, plan_of):
    backfill_df = (
        Inputs(spark, small_tables).fact_sources().fact_of_days([date(2024, 6, 1)])
    )
    for df in (default_window_sales(spark, small_tables), backfill_df):
        pushed_filters = " ".join(re.findall(r"PushedFilters: .*", plan_of(df)))
        assert (
            "(order_date,2024" in pushed_filters
            and "(transaction_date,2024" in pushed_filters
        )


def test_monthly_revenue_prunes_unused_columns(spark, small_tables, plan_of):
    plan = plan_of(queries.monthly_revenue(spark, small_tables))
    scanned_columns = set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan)))
    )
    assert scanned_columns == {"price", "order_date", "store_id", "transaction_date"}


def test_top_categories_prunes_old_fact_partitions(
    spark, warehouse, odd_tables, plan_of
):
    inputs = Inputs(spark, odd_tables)
    fact_df = publish_fact(warehouse, inputs.fact_sources().fact()).read()
    plan = plan_of(top_categories(fact_df, inputs.products("category")))
    assert re.search(r"PartitionFilters: .*order_date#\d+ >= Subquery", plan)


@pytest.mark.parametrize(
    "query", [store_audit_sample, queries.top_products_per_category]
)
def test_group_limit_is_applied_before_shuffle(spark, small_tables, plan_of, query):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(query(spark, small_tables))
    )
