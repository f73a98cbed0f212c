"""Union online and offline sales, and build the sales fact table and the daily mart."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.functions.clock import (
    LoadWindow,
    day_start,
    local_date,
    distinct_month_starts,
    wall_clock,
)
from tillmart.functions.money import TOTAL_TYPE, total
from tillmart.operators.gathering import TASK, RangePartitioner
from tillmart.operators.joins import lookup_join, split_by_keys, with_dimensions
from tillmart.operators.rows import isin_null_safe, union_all
from tillmart.schemas import FACT_SALES, MART_SALES_DAILY

# The two values of `transaction_type`, and the `store_id` of every online order.
ONLINE = "ONLINE"
OFFLINE = "OFFLINE"
ONLINE_STORE = "ONLINE STORE"


def union_channels(online_df: DataFrame, offline_df: DataFrame) -> DataFrame:
    """Union both channels into one row per sale. Supports batch and streaming inputs.

    `order_date` is the business date, `sold_at` the absolute timestamp and `sold_local` the local
    wall-clock time. Store sales have no time of day, so they are timestamped at the start of day.
    """
    common_cols = ["customer_id", "product_id", "quantity", "price", "created_at"]
    online_sales_df = online_df.select(
        F.lit(ONLINE).alias("transaction_type"),
        "order_id",
        F.lit(ONLINE_STORE).alias("store_id"),
        *common_cols,
        local_date("order_date").alias("order_date"),
        F.col("order_date").alias("sold_at"),
        wall_clock("order_date").alias("sold_local"),
    )
    offline_sales_df = offline_df.select(
        F.lit(OFFLINE).alias("transaction_type"),
        F.col("transaction_id").alias("order_id"),
        "store_id",
        *common_cols,
        F.col("transaction_date").alias("order_date"),
        day_start("transaction_date").alias("sold_at"),
        F.col("transaction_date").cast("timestamp_ntz").alias("sold_local"),
    )
    return online_sales_df.unionByName(offline_sales_df)


def sales_in_window(
    online_df: DataFrame, offline_df: DataFrame, window: LoadWindow
) -> DataFrame:
    """Return the sales in the load window, with the run timestamp as `run_at`."""
    return union_channels(
        online_df.filter(window.covers_instant("order_date")),
        offline_df.filter(window.covers_date("transaction_date")),
    ).withColumn("run_at", window.stamp())


def sales_for_dates(
    online_df: DataFrame, offline_df: DataFrame, dates: Collection[date | None]
) -> DataFrame:
    """Return the sales for the given business dates; `None` matches null dates.

    Online orders are also filtered by timestamp range, since file skipping requires a filter on
    a stored column.
    """
    ordered_at = F.col("order_date")
    scan_filter = ordered_at.isNull() if None in dates else F.lit(False)
    if non_null_dates := [day for day in dates if day]:
        start = day_start(F.lit(min(non_null_dates)))
        end = day_start(F.date_add(F.lit(max(non_null_dates)), 1))
        scan_filter |= (ordered_at >= start) & (ordered_at < end)
    sales_df = union_channels(online_df.filter(scan_filter), offline_df)
    return sales_df.filter(isin_null_safe(F.col("order_date"), dates))


def filter_dated_sales(sales_df: DataFrame) -> DataFrame:
    return sales_df.filter(F.col("order_date").isNotNull())


def filter_purchases(sales_df: DataFrame) -> DataFrame:
    """Keep sales with a date and a positive quantity, which excludes returns."""
    return filter_dated_sales(sales_df).filter(F.col("quantity") > 0)


def with_names(
    sales_df: DataFrame,
    customers_df: DataFrame,
    products_df: DataFrame,
    partition_by: str | RangePartitioner | None = None,
) -> DataFrame:
    """Add each sale's current `customer_name` and `product_name`, or null if there is no match."""
    dimensions = {
        "customer_id": customers_df.select(
            "customer_id", F.col("name").alias("customer_name")
        ),
        "product_id": products_df.select("product_id", "product_name"),
    }
    return with_dimensions(sales_df, dimensions, partition_by)


def build_sales_fact(
    sales_df: DataFrame,
    customers_df: DataFrame,
    products_df: DataFrame,
    gathered: bool = False,
) -> DataFrame:
    """Enrich sales with current customer and product names, and select the fact table's columns.

    Set `gathered` if the result will be written. It repartitions by date before the name columns
    double the data size.
    """
    partition_by = None
    if gathered:
        sales_df = sales_df.select(
            [name for name in FACT_SALES.schema.names if name in sales_df.columns]
        )
        partition_by = (
            RangePartitioner.of(sales_df, "order_date", ["order_id"]) or "order_date"
        )
    return with_names(sales_df, customers_df, products_df, partition_by).select(
        FACT_SALES.schema.names
    )


@dataclass(frozen=True)
class FactSources:
    """The two sales tables and two current dimensions that the fact table is built from.

    `online` and `offline` are functions that read at least the given months, or all for `None`.
    """

    online: Callable[[Collection | None], DataFrame]
    offline: Callable[[Collection | None], DataFrame]
    customers: DataFrame
    products: DataFrame

    @classmethod
    def of(
        cls,
        online_df: DataFrame,
        offline_df: DataFrame,
        customers_df: DataFrame,
        products_df: DataFrame,
    ) -> FactSources:
        """Create sources from sales DataFrames that are not partitioned by month."""
        return cls(lambda _: online_df, lambda _: offline_df, customers_df, products_df)

    def sales(self) -> DataFrame:
        return union_channels(self.online(None), self.offline(None))

    def fact(self, gathered: bool = False) -> DataFrame:
        return build_sales_fact(self.sales(), self.customers, self.products, gathered)

    def fact_of_days(
        self, dates: Collection[date | None] | None, gathered: bool = False
    ) -> DataFrame:
        return build_sales_fact(
            self._sales_of_days(dates), self.customers, self.products, gathered
        )

    def mart_of_days(self, dates: Collection[date | None] | None) -> DataFrame:
        return build_mart_from_sales(
            self._sales_of_days(dates), self.customers, self.products
        )

    def _sales_of_days(self, dates: Collection[date | None] | None) -> DataFrame:
        if dates is None:
            return self.sales()
        months = distinct_month_starts(dates)
        return sales_for_dates(self.online(months), self.offline(months), dates)


def with_category(df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Add each product's current `category`, or null if it has none."""
    return lookup_join(df, products_df.select("product_id", "category"), ["product_id"])


def build_daily_mart(fact_df: DataFrame) -> DataFrame:
    """Aggregate units, amount and distinct orders by day, product, customer name, channel and store.

    Order IDs are unique per channel, and the channel is part of the grain. Counting rows
    therefore counts distinct orders, without the second shuffle of a distinct aggregate.

    The grain is nearly as fine as the fact table's, so map-side aggregation would only waste
    memory. Range partitioning on the key leaves the rows clustered by date, ready to be written,
    and still spreads a high-volume date across tasks.
    """
    keys = MART_SALES_DAILY.key
    return _aggregate_sales(
        fact_df.select(*keys, "quantity", "price").repartitionByRange(*keys), *keys
    )


def build_mart_from_sales(
    sales_df: DataFrame, customers_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Build the daily mart directly from `sales_df`, which is read several times.

    Large inputs are range-partitioned by the grain columns that need no dimension lookup. Rows
    are packed for the shuffle, then enriched with names and aggregated within each partition.
    """
    secondary_keys = ["product_id", "transaction_type", "store_id"]
    projected_df = sales_df.select(
        "order_date", *secondary_keys, "customer_id", "quantity", "price"
    )
    if not (
        partitioner := RangePartitioner.of(projected_df, "order_date", secondary_keys)
    ):
        return build_daily_mart(build_sales_fact(sales_df, customers_df, products_df))
    enriched_df = with_names(projected_df, customers_df, products_df, partitioner)
    return _aggregate_sales(enriched_df, TASK, *MART_SALES_DAILY.key).drop(TASK)


def _aggregate_sales(fact_df: DataFrame, *keys: str) -> DataFrame:
    return fact_df.groupBy(*keys).agg(
        F.sum("quantity").alias("total_quantity"),
        total("price").alias("total_price_paid"),
        F.count("*").alias("total_order"),
    )


def build_mart_from_partitioned_fact(fact_df: DataFrame) -> DataFrame:
    """Build the daily mart from a fact table already partitioned by date and cheap to rescan.

    A sale with a unique mart key is projected to a mart row without a shuffle. Duplicate keys are
    found by shuffling only key hashes, and only the sales that may match them are shuffled in full.
    """
    keys = MART_SALES_DAILY.key
    hash_key_cols = ["order_date", "key_hash"]
    hashed_df = fact_df.withColumn("key_hash", F.hash(*keys))
    duplicate_hashes_df = (
        hashed_df.groupBy(hash_key_cols)
        .count()
        .filter(F.col("count") > 1)
        .select(hash_key_cols)
    )
    to_aggregate_df, unique_df = split_by_keys(hashed_df, duplicate_hashes_df)
    single_sale_mart_df = unique_df.select(
        *keys,
        F.col("quantity").cast("long").alias("total_quantity"),
        F.col("price").cast(TOTAL_TYPE).alias("total_price_paid"),
        F.lit(1).cast("long").alias("total_order"),
    )
    return union_all(single_sale_mart_df, build_daily_mart(to_aggregate_df))
