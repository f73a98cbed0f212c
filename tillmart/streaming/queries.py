"""Entry points for running the streaming jobs on a folder of input tables.

Each job reads its tables as file streams, processes all available data, and returns its result
table from the warehouse at `output`, which defaults to a new warehouse in the session's shared
folder. Rerunning with the same `output` resumes from the checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmart.schemas import (
    CUSTOMER_HISTORY,
    CUSTOMER_SNAPSHOTS,
    OFFLINE_LINES,
    OFFLINE_SALES,
    ONLINE_FILES,
    ONLINE_SALES,
    PRODUCT_CHANGES,
    PRODUCT_HISTORY,
)
from tillmart.sources.inputs import Inputs
from tillmart.storage.warehouse import Warehouse
from tillmart.streaming import (
    dimensions,
    ingest,
    marts,
    returns,
    spend_tiers,
    web_activity,
)


def stream_online_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest and deduplicate new web orders from files that pass validation."""
    inputs = Inputs(spark, folder)
    job = ingest.ingest_online(inputs.stream(ONLINE_FILES), inputs.read(ONLINE_SALES))
    return job.catch_up(Warehouse.at(spark, output))


def stream_offline_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest and deduplicate new store sales from well-formed lines."""
    inputs = Inputs(spark, folder)
    job = ingest.ingest_offline(
        inputs.stream(OFFLINE_LINES), inputs.read(OFFLINE_SALES)
    )
    return job.catch_up(Warehouse.at(spark, output))


def stream_customer_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the valid rows of each snapshot into the customer history."""
    inputs = Inputs(spark, folder)
    # A snapshot may span several files and must not be split across batches.
    job = dimensions.track_customer_history(
        inputs.stream(CUSTOMER_SNAPSHOTS, batch_bytes=None)
    )
    return job.catch_up(inputs.adopt_into(output, CUSTOMER_HISTORY))


def stream_product_catalog(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update the catalog with each product's latest change, regardless of arrival order."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.at(spark, output)
    dimensions.initialize_catalog(warehouse, inputs.read(PRODUCT_HISTORY))
    return dimensions.track_catalog(inputs.stream(PRODUCT_CHANGES)).catch_up(warehouse)


def stream_fact_sales(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load sales with a known customer and product into the fact table."""
    inputs = Inputs(spark, folder)
    job = marts.load_sales_fact(
        inputs.sales_stream(), inputs.customers("name"), inputs.products("product_name")
    )
    return job.catch_up(Warehouse.at(spark, output))


def stream_mart_daily(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update the daily mart, attributing late-arriving sales to their order dates."""
    inputs = Inputs(spark, folder)
    job = marts.load_sales_mart(
        inputs.sales_stream(), inputs.customers("name"), inputs.products("product_name")
    )
    return job.catch_up(Warehouse.at(spark, output))


def stream_daily_close(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Aggregate daily totals per store, split into on-time and late-arriving sales."""
    job = marts.aggregate_daily_store_sales(Inputs(spark, folder).sales_stream())
    return job.catch_up(Warehouse.at(spark, output))


def stream_sliding_revenue(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Aggregate web orders and revenue over one-hour windows that slide every 15 minutes."""
    job = web_activity.track_sliding_revenue(Inputs(spark, folder).stream(ONLINE_SALES))
    return job.catch_up(Warehouse.at(spark, output))


def stream_order_sessions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Group each customer's web orders into shopping sessions."""
    job = web_activity.track_sessions(Inputs(spark, folder).stream(ONLINE_SALES))
    return job.catch_up(Warehouse.at(spark, output))


def stream_spend_tiers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Track each customer's cumulative spend, first sale date and tier."""
    job = spend_tiers.track_spend_tiers(Inputs(spark, folder).sales_stream())
    return job.catch_up(Warehouse.at(spark, output))


def stream_cross_channel_returns(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Match store returns to candidate web orders from the preceding 30 days."""
    job = returns.track_returns(Inputs(spark, folder).sales_stream())
    return job.catch_up(Warehouse.at(spark, output))
