"""Streaming updates to the sales fact table, the daily mart and the daily store totals.

Dimensions are materialized once at job startup, so name changes take effect only after a restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.functions.clock import local_date, month_start
from tillmart.functions.money import total
from tillmart.operators.rows import labels_where, all_not_null
from tillmart.operators.sales import (
    filter_dated_sales,
    build_sales_fact,
    build_mart_from_sales,
)
from tillmart.schemas import FACT_SALES, MART_SALES_DAILY, TableSpec
from tillmart.session import materialize, materialize_as_files, small_tasks
from tillmart.storage.merge import append_new
from tillmart.storage.warehouse import Warehouse
from tillmart.streaming.runner import MicroBatch, StreamJob

PARKED_SALES = TableSpec(
    "parked_sales",
    f"{FACT_SALES.columns}, missing_dimensions array<string>",
    key=FACT_SALES.key,
    sparse=True,
)

STORE_DAILY_TOTALS = TableSpec(
    "store_days",
    """transaction_type string, store_id string, order_date date, closed_sales bigint,
    closed_revenue decimal(28,2), late_sales bigint, late_revenue decimal(28,2)""",
    key=("transaction_type", "store_id", "order_date"),
    partition_by="month",
    derive_partition=lambda: month_start("order_date"),
)

STORE_DAY_ADJUSTMENTS = TableSpec(
    "store_day_adjustments",
    """transaction_type string, order_id string, store_id string, order_date date,
    price decimal(18,2), created_at timestamp, reason string""",
    key=("transaction_type", "order_id"),
    sparse=True,
)


def _make_sum_reducer(spec: TableSpec) -> Callable[[DataFrame], DataFrame]:
    """Return a reducer that groups by the table key and sums every other column."""
    measures = [
        F.sum(name).alias(name) for name in spec.schema.names if name not in spec.key
    ]
    return lambda df: df.groupBy(*spec.key).agg(*measures)


def _enrich_and_split_sales(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add customer and product names to sales, and split them into matched and unmatched rows.

    Unmatched rows list the failed lookups in `missing_dimensions`.
    """
    fact = materialize(build_sales_fact(sales, customers, products))
    has_names = all_not_null("customer_name", "product_name")
    missing = labels_where(
        {name: F.isnull(f"{name}_name") for name in ("customer", "product")}
    )
    return fact.filter(has_names), fact.filter(~has_names).withColumn(
        "missing_dimensions", missing
    )


def load_sales_fact(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> StreamJob:
    """Append sales to the fact table, or to `PARKED_SALES` if a dimension lookup fails."""
    customers, products = map(materialize_as_files, (customers, products))

    def process_batch(batch: MicroBatch) -> None:
        matched, unmatched = _enrich_and_split_sales(batch.rows, customers, products)
        batch.append(PARKED_SALES, unmatched)
        batch.append(FACT_SALES, matched)

    return StreamJob("fact_sales", sales, process_batch, FACT_SALES)


def reprocess_parked_sales(
    warehouse: Warehouse, customers: DataFrame, products: DataFrame
) -> int:
    """Move parked sales that now match both dimensions to the fact table; return the insert count.

    The fact table append is idempotent and commits first, so a failure between commits loses no data.
    """
    parked_version = warehouse.table(PARKED_SALES).version()
    sales = parked_version.read().drop("customer_name", "product_name")
    matched, unmatched = _enrich_and_split_sales(sales, customers, products)
    inserted_count = append_new(warehouse.table(FACT_SALES).version(), matched)
    parked_version.replace(unmatched)
    return inserted_count


def load_sales_mart(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> StreamJob:
    """Add each batch's totals to the mart, rewriting only the affected date partitions."""
    with small_tasks(sales.sparkSession):
        customers, products = map(materialize_as_files, (customers, products))

    def process_batch(batch: MicroBatch) -> None:
        batch_totals = build_mart_from_sales(batch.rows, customers, products)
        batch.fold(MART_SALES_DAILY, batch_totals, _make_sum_reducer(MART_SALES_DAILY))

    return StreamJob("mart_daily", sales, process_batch, MART_SALES_DAILY)


def aggregate_daily_store_sales(sales: DataFrame, grace_days: int = 3) -> StreamJob:
    """Aggregate sales by store and day, with separate totals for late-arriving sales.

    A sale is late if it was loaded more than `grace_days` after its order date. The load time
    comes from `created_at`, so the totals do not depend on micro-batch boundaries.
    """

    def process_batch(batch: MicroBatch) -> None:
        delay_days = F.datediff(local_date("created_at"), "order_date")
        on_time = F.coalesce(delay_days <= grace_days, F.lit(False))
        reason = F.when(F.isnull("order_date"), "undated").otherwise("late")
        batch.append(
            STORE_DAY_ADJUSTMENTS,
            batch.rows.filter(~on_time).withColumn("reason", reason),
        )
        batch_totals = (
            filter_dated_sales(batch.rows)
            .groupBy(*STORE_DAILY_TOTALS.key)
            .agg(
                F.count_if(on_time).alias("closed_sales"),
                total(F.when(on_time, F.col("price"))).alias("closed_revenue"),
                F.count_if(~on_time).alias("late_sales"),
                total(F.when(~on_time, F.col("price"))).alias("late_revenue"),
            )
        )
        batch.fold(
            STORE_DAILY_TOTALS, batch_totals, _make_sum_reducer(STORE_DAILY_TOTALS)
        )

    return StreamJob("daily_close", sales, process_batch, STORE_DAILY_TOTALS)
