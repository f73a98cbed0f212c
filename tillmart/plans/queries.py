"""Entry points that run the load plans against a folder of input tables.

Each leaves the inputs untouched, writes to the warehouse at `output` (by default a new one in the
session's shared folder), and returns the resulting table. Rerunning with the same `output`
completes any remaining work without creating duplicates. In `strict` mode, any finding fails the
load before it publishes.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions.clock import LoadWindow
from tillmart.operators.sales import build_daily_mart, sales_in_window
from tillmart.plans import customers, erasure, renames, sales_loads
from tillmart.plans.dimensions import load_dimension
from tillmart.plans.exports import export_channels
from tillmart.plans.fact import publish_fact
from tillmart.plans.mart import publish_mart
from tillmart.plans.refresh import refresh_all
from tillmart.plans.setup import set_up
from tillmart.schemas import (
    CUSTOMER_HISTORY,
    CUSTOMER_SNAPSHOTS,
    CUSTOMERS,
    FACT_SALES,
    MART_SALES_DAILY,
    OFFLINE_LINES,
    OFFLINE_SALES,
    ONLINE_FILES,
    ONLINE_SALES,
    PRODUCT_CHANGES,
    PRODUCT_HISTORY,
    PRODUCTS,
    STORED_TABLES,
)
from tillmart.session import materialize, run_concurrently
from tillmart.sources.customer_exports import latest_export
from tillmart.sources.feeds import FEEDS, OFFLINE_FEED, ONLINE_FEED, Feed
from tillmart.sources.inputs import Inputs
from tillmart.storage.database import Database
from tillmart.storage.warehouse import Warehouse

# Default run times and window, in the business time zone: the Q1 2025 load and a regular
# morning run.
RUN_AT = datetime(2025, 4, 2, 1)
QUARTER_LOAD = LoadWindow(
    RUN_AT, start=datetime(2024, 12, 15), end=datetime(2025, 3, 25)
)
MORNING_LOAD = LoadWindow(datetime(2024, 12, 22, 5, 30))

RETENTION_LIMIT = datetime(2024, 1, 1)


def _load_feed(
    inputs: Inputs, output: str | None, feed: Feed, window: LoadWindow
) -> DataFrame:
    warehouse = inputs.adopt_into(output, feed.sales)
    return sales_loads.load_sales(
        warehouse, feed, inputs.read(feed.deliveries), window
    ).read()


def load_online_sales(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    window: LoadWindow = QUARTER_LOAD,
) -> DataFrame:
    """Append new web orders within `window` from all valid JSON files."""
    return _load_feed(Inputs(spark, folder), output, ONLINE_FEED, window)


def load_offline_sales(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    window: LoadWindow = QUARTER_LOAD,
) -> DataFrame:
    """Append new store sales within `window` from all valid CSV files."""
    return _load_feed(Inputs(spark, folder), output, OFFLINE_FEED, window)


def default_window_sales(
    spark: SparkSession, folder: str, window: LoadWindow = MORNING_LOAD
) -> DataFrame:
    """Return stored sales within `window`: by default 24 hours online and two dates in stores."""
    inputs = Inputs(spark, folder)
    channels = (
        inputs.read(spec, window.months()) for spec in (ONLINE_SALES, OFFLINE_SALES)
    )
    return sales_in_window(*channels, window).drop(
        "created_at", "sold_at", "sold_local"
    )


def concurrent_load_commits(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    backfill: LoadWindow = QUARTER_LOAD,
) -> DataFrame:
    """Run a backfill and a daily load with overlapping windows concurrently against one table.

    Returns each order ID with its row count, which is 1 regardless of commit order, and whether
    either load appended it.
    """
    inputs = Inputs(spark, folder)
    warehouse = inputs.adopt_into(output, ONLINE_SALES)
    end = backfill.bounds()[1]
    half_day = timedelta(hours=12)
    daily = LoadWindow(backfill.run_at, start=end - half_day, end=end + half_day)
    load = partial(
        sales_loads.load_sales, warehouse, ONLINE_FEED, inputs.read(ONLINE_FILES)
    )
    run_concurrently(spark, partial(load, backfill), partial(load, daily))
    return (
        warehouse.read(ONLINE_SALES)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("row_count"),
            F.bool_or(F.col("created_at").eqNullSafe(backfill.stamp())).alias(
                "appended"
            ),
        )
    )


def load_sales_with_quarantine(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Load both feeds with record-level quarantine and return each record's outcome."""
    inputs = Inputs(spark, folder)
    warehouse = inputs.adopt_into(output, ONLINE_SALES, OFFLINE_SALES)
    raw_by_feed = {feed: inputs.read(feed.deliveries) for feed in FEEDS}
    return sales_loads.load_with_quarantine(warehouse, raw_by_feed, run_at)


def upsert_offline_corrections(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Upsert the latest resent record for each sale into the store sales table."""
    inputs = Inputs(spark, folder)
    warehouse = inputs.adopt_into(output, OFFLINE_SALES)
    lines = inputs.read(OFFLINE_LINES)
    return sales_loads.merge_corrections(warehouse, OFFLINE_FEED, lines, run_at)


def load_customer_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the latest snapshot into the customer history if it passes validation."""
    inputs = Inputs(spark, folder)
    snapshot = latest_export(inputs.read(CUSTOMER_SNAPSHOTS))
    return customers.merge_exports(
        inputs.adopt_into(output, CUSTOMER_HISTORY), snapshot
    ).read()


def replay_customer_snapshots(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge all valid snapshots into the customer history, oldest first."""
    inputs = Inputs(spark, folder)
    snapshots = inputs.read(CUSTOMER_SNAPSHOTS)
    return customers.merge_exports(
        inputs.adopt_into(output, CUSTOMER_HISTORY), snapshots
    ).read()


def load_customers(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the customer dimension from each customer's current history record."""
    warehouse = Inputs(spark, folder).adopt_into(output, CUSTOMER_HISTORY)
    return load_dimension(warehouse, CUSTOMER_HISTORY, CUSTOMERS, strict).read()


def refresh_customer_dimension(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Merge the latest snapshot into the history and return the refreshed customer dimension."""
    inputs = Inputs(spark, folder)
    snapshot = latest_export(inputs.read(CUSTOMER_SNAPSHOTS))
    warehouse = inputs.adopt_into(output, CUSTOMER_HISTORY)
    return customers.refresh_customers(warehouse, snapshot, strict).read()


def compact_customer_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge consecutive customer history versions with identical attributes."""
    return customers.compact_history(
        Inputs(spark, folder).adopt_into(output, CUSTOMER_HISTORY)
    )


def repair_customer_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Repair gaps, overlaps and multiple open versions in the customer history."""
    return customers.repair_history(
        Inputs(spark, folder).adopt_into(output, CUSTOMER_HISTORY)
    )


def load_products(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the product dimension from each product's current history record."""
    warehouse = Inputs(spark, folder).adopt_into(output, PRODUCT_HISTORY)
    return load_dimension(warehouse, PRODUCT_HISTORY, PRODUCTS, strict).read()


def create_and_seed_tables(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Create the mart's tables and return the product history with the seed products."""
    return set_up(
        Inputs(spark, folder).adopt_into(output, PRODUCT_HISTORY), run_at
    ).read()


def load_fact_sales(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the sales fact table from both channels, with current customer and product names."""
    sources = Inputs(spark, folder).fact_sources()
    return publish_fact(Warehouse.at(spark, output), sources, strict).read()


def load_mart_sales_daily(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the mart: quantity, revenue and orders per day, product, customer, channel and store."""
    sources = Inputs(spark, folder).fact_sources()
    return publish_mart(Warehouse.at(spark, output), sources, strict).read()


def refresh_mart_end_to_end(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    window: LoadWindow = QUARTER_LOAD,
    strict: bool = False,
) -> DataFrame:
    """Run the full pipeline from the raw inputs and return the daily mart."""
    inputs = Inputs(spark, folder)
    return refresh_all(
        inputs, inputs.adopt_into(output, *STORED_TABLES), window, strict
    )


def _ensure_mart_exists(inputs: Inputs, warehouse: Warehouse) -> None:
    if not warehouse.table(MART_SALES_DAILY).version().number:
        publish_mart(warehouse, publish_fact(warehouse, inputs.fact_sources()).version)


def erase_inactive_customers(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    limit: datetime = RETENTION_LIMIT,
) -> DataFrame:
    """Erase PII across tables for customers inactive since `limit`, and return the history."""
    inputs = Inputs(spark, folder)
    warehouse = inputs.adopt_into(output, ONLINE_SALES, OFFLINE_SALES)
    if not warehouse.table(CUSTOMERS).version().number:
        warehouse.write(CUSTOMER_HISTORY, inputs.read(CUSTOMER_HISTORY))
        load_dimension(warehouse, CUSTOMER_HISTORY, CUSTOMERS)
    _ensure_mart_exists(inputs, warehouse)
    erasure.erase_inactive(warehouse, limit)
    return erasure.history_with_erasures(warehouse)


def export_channel_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the JSON and CSV exports and return all sales as read back from them."""
    return export_channels(
        Inputs(spark, folder).adopt_into(output, ONLINE_SALES, OFFLINE_SALES)
    )
