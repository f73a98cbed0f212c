"""Entry points for running the data-quality checks on a folder of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions.clock import LoadWindow
from tillmart.operators.rows import union_all
from tillmart.plans.queries import QUARTER_LOAD
from tillmart.quality import feeds, histories, identity, keys, sales
from tillmart.schemas import (
    CUSTOMER_HISTORY,
    CUSTOMER_SNAPSHOTS,
    OFFLINE_LINES,
    OFFLINE_SALES,
    ONLINE_FILES,
    ONLINE_SALES,
    PRODUCT_HISTORY,
)
from tillmart.sources.customer_exports import latest_export
from tillmart.sources.feeds import FEEDS, OFFLINE_FEED, ONLINE_FEED
from tillmart.sources.inputs import Inputs


def check_feed_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing and unexpected columns in each feed file."""
    inputs = Inputs(spark, folder)
    return feeds.detect_schema_drift(
        inputs.read(ONLINE_FILES), inputs.read(OFFLINE_LINES)
    )


def validate_online_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each violation in the online feed, with its file, record, field and value."""
    return feeds.find_feed_violations(
        ONLINE_FEED, Inputs(spark, folder).read(ONLINE_FILES)
    )


def validate_offline_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each violation in the offline CSV feed, with its line, field and value."""
    violations = feeds.find_feed_violations(
        OFFLINE_FEED, Inputs(spark, folder).read(OFFLINE_LINES)
    )
    line_id = F.col("record_no").alias("line_id")
    return violations.select(line_id, "file_id", "field", "rule", "bad_value")


def preview_sales_load(
    spark: SparkSession, folder: str, window: LoadWindow = QUARTER_LOAD
) -> DataFrame:
    """Report which files a load would accept or reject, and what its window would exclude."""
    inputs = Inputs(spark, folder)
    return union_all(
        *(
            feeds.preview_load(feed, inputs.read(feed.deliveries), window)
            for feed in FEEDS
        )
    )


def validate_customer_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Find nulls, malformed dates and duplicate ids in each customer export."""
    return feeds.find_export_violations(Inputs(spark, folder).read(CUSTOMER_SNAPSHOTS))


def reconcile_feed_with_stored(
    spark: SparkSession,
    folder: str,
    start: date = date(2024, 12, 1),
    end: date = date(2024, 12, 31),
) -> DataFrame:
    """Classify each online order in the period as feed-only, stored-only, equal or different."""
    inputs = Inputs(spark, folder)
    return feeds.reconcile_orders(
        inputs.read(ONLINE_FILES), inputs.read(ONLINE_SALES), start, end
    )


def customer_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Preview how merging the latest export would affect each customer."""
    inputs = Inputs(spark, folder)
    export = latest_export(inputs.read(CUSTOMER_SNAPSHOTS))
    return histories.preview_merge(export, inputs.read(CUSTOMER_HISTORY))


def check_history_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Find null starts, inverted intervals, overlaps and gaps in both history tables."""
    inputs = Inputs(spark, folder)
    return union_all(
        histories.find_interval_violations(inputs.read(CUSTOMER_HISTORY), "customer"),
        histories.find_interval_violations(inputs.read(PRODUCT_HISTORY), "product"),
    )


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find primary keys that would be duplicated in a dimension or in the fact table."""
    inputs = Inputs(spark, folder)
    return keys.find_primary_key_violations(
        inputs.sales(), inputs.read(CUSTOMER_HISTORY), inputs.read(PRODUCT_HISTORY)
    )


def check_mart_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find (date, product) keys with multiple mart rows or a null date."""
    inputs = Inputs(spark, folder)
    return keys.find_mart_key_violations(inputs.sales(), inputs.customers("name"))


def check_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer and product ids in sales that are missing from the dimensions, with revenue."""
    inputs = Inputs(spark, folder)
    all_sales = inputs.sales()
    return union_all(
        keys.find_orphan_keys(all_sales, inputs.read(CUSTOMER_HISTORY), "customer"),
        keys.find_orphan_keys(all_sales, inputs.read(PRODUCT_HISTORY), "product"),
    )


def match_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a current id for orphan ids that differ only in case or surrounding spaces."""
    inputs = Inputs(spark, folder)
    all_sales = inputs.sales()
    return union_all(
        keys.find_misspelled_keys(all_sales, inputs.read(CUSTOMER_HISTORY), "customer"),
        keys.find_misspelled_keys(all_sales, inputs.read(PRODUCT_HISTORY), "product"),
    )


def check_prices_against_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Find sales whose amount does not match the list price at the time of sale."""
    inputs = Inputs(spark, folder)
    return sales.find_price_mismatches(inputs.sales(), inputs.read(PRODUCT_HISTORY))


def profile_sales_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile null counts, distinct counts and skew for every column of both sales tables."""
    inputs = Inputs(spark, folder)
    tables = (ONLINE_SALES, OFFLINE_SALES)
    return union_all(
        *(sales.profile_columns(inputs.read(spec), spec.name) for spec in tables)
    )


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the lag in days between sale and load, to help size the load window."""
    return sales.profile_load_lag(Inputs(spark, folder).sales())


def double_booked_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Find online orders that were duplicated under a new id within one minute."""
    return sales.find_duplicate_orders(Inputs(spark, folder).read(ONLINE_SALES))


def store_reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of three or more consecutive days in which a store reported no sales."""
    return sales.find_reporting_gaps(Inputs(spark, folder).read(OFFLINE_SALES))


def store_audit_sample(spark: SparkSession, folder: str, seed: int = 1) -> DataFrame:
    """Return a reproducible random sample of 50 sales per store to audit against receipts."""
    return sales.audit_sample(Inputs(spark, folder).read(OFFLINE_SALES), seed=seed)


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster accounts by shared current or past email addresses, with each cluster's spend."""
    inputs = Inputs(spark, folder)
    return identity.identity_clusters(inputs.read(CUSTOMER_HISTORY), inputs.sales())


def duplicate_signups(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer pairs with the same registration date and near-identical names."""
    return identity.duplicate_signups(
        Inputs(spark, folder).customers("name", "registration_date")
    )
