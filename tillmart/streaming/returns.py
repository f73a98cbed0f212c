"""Match store returns to the web orders they may have originated from."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions.clock import month_start, months_spanned
from tillmart.operators.joins import lookup_join
from tillmart.operators.rows import union_all
from tillmart.operators.sales import OFFLINE, ONLINE, filter_dated_sales
from tillmart.schemas import TableSpec
from tillmart.session import materialize_as_files
from tillmart.storage.table import TableVersion
from tillmart.streaming.runner import MicroBatch, StreamJob

# Stores both orders and returns, because either side of the join may arrive arbitrarily late.
MATCHABLE_SALES = TableSpec(
    "matchable_sales",
    """transaction_type string, order_id string, store_id string, customer_id string,
    product_id string, order_date date""",
    key=("transaction_type", "order_id"),
    partition_by="month",
    derive_partition=lambda: month_start("order_date"),
)

RETURN_MATCHES = replace(
    MATCHABLE_SALES,
    name="return_matches",
    columns="""transaction_id string, order_id string, store_id string, customer_id string,
    product_id string, transaction_date date, days_between int""",
    key=("transaction_id", "order_id"),
    derive_partition=lambda: month_start("transaction_date"),
)


def match_returns(returns: DataFrame, orders: DataFrame, max_days: int) -> DataFrame:
    """Left join returns to orders for the same customer and product up to `max_days` earlier.

    Returns with the same customer, product and date match the same orders, so the lookup runs
    once per combination. Including week and date in the join keys reduces skew from high-volume
    accounts, and the final join produces no rows that need to be filtered out.
    """

    def get_epoch_week(date_col: Column | str) -> Column:
        return F.floor(F.unix_date(date_col) / 7)

    renamed_returns = returns.withColumnsRenamed(
        {"order_id": "transaction_id", "order_date": "transaction_date"}
    )
    keys = ["customer_id", "product_id", "transaction_date"]
    orders_with_week = orders.withColumn("week", get_epoch_week("order_date"))
    first_week = get_epoch_week(F.date_sub("transaction_date", max_days))
    days_between = F.datediff("transaction_date", "order_date")
    candidates = (
        renamed_returns.select(keys)
        .distinct()
        .withColumn(
            "week",
            F.explode(F.sequence(first_week, get_epoch_week("transaction_date"))),
        )
        .join(orders_with_week, ["customer_id", "product_id", "week"])
        .filter(days_between.between(0, max_days))
        .select(*keys, "order_id", days_between.alias("days_between"))
    )
    # AQE can split skewed partitions on both sides of an inner join, but only one of an outer join.
    matched = renamed_returns.join(candidates, keys)
    unmatched = lookup_join(
        renamed_returns, candidates.select(keys).distinct(), keys, "left_anti"
    )
    return union_all(matched, unmatched).select(RETURN_MATCHES.schema.names)


def track_returns(sales: DataFrame, max_days: int = 30) -> StreamJob:
    """Recompute matches for each batch's customer-product pairs in the affected months.

    A stream-stream outer join would need a watermark and could not retract unmatched rows.
    """
    channel = F.col("transaction_type")
    quantity = F.col("quantity")
    is_order = (channel == ONLINE) & (quantity > 0)
    is_return = (channel == OFFLINE) & (quantity < 0)

    def recompute_matches(version: TableVersion, batch: MicroBatch, **metadata) -> None:
        day = F.col("order_date")
        keys = ["customer_id", "product_id"]
        end_date = F.date_add(day, F.when(channel == ONLINE, max_days).otherwise(0))
        if not (months := months_spanned(batch.rows, day, end_date)):
            return
        order_months = months_spanned(
            batch.rows, F.date_sub(month_start(day), max_days), end_date
        )
        batch_keys = materialize_as_files(batch.rows.select(keys).distinct())
        snapshot = batch.warehouse.table(MATCHABLE_SALES).version()

        def read_sales(channel_name: str, partitions: list[str]) -> DataFrame:
            return lookup_join(
                snapshot.read(partitions).filter(channel == channel_name),
                batch_keys,
                keys,
                "left_semi",
            )

        matches = match_returns(
            read_sales(OFFLINE, months), read_sales(ONLINE, order_months), max_days
        )
        unaffected = lookup_join(version.read(months), batch_keys, keys, "left_anti")
        version.replace_partitions(unaffected.unionByName(matches), months, **metadata)

    def process_batch(batch: MicroBatch) -> None:
        batch.append(MATCHABLE_SALES, batch.rows)
        batch.change(RETURN_MATCHES, recompute_matches, batch)

    matchable_sales = filter_dated_sales(sales).filter(is_order | is_return)
    return StreamJob(
        "cross_channel_returns", matchable_sales, process_batch, RETURN_MATCHES
    )
