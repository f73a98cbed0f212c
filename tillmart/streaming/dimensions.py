"""Streaming updates to the customer history and the product catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.operators.history import current_versions
from tillmart.operators.rows import last_per_key
from tillmart.plans.customers import merge_records, get_unmerged_records
from tillmart.plans.products import TRACKED, is_complete_edit
from tillmart.schemas import (
    CUSTOMER_HISTORY,
    CUSTOMER_SNAPSHOTS,
    PRODUCT_CHANGES,
    PRODUCTS,
    TableSpec,
)
from tillmart.sources.violations import VIOLATIONS_SCHEMA
from tillmart.storage.warehouse import Warehouse
from tillmart.streaming.runner import MicroBatch, StreamJob

QUARANTINED_CUSTOMER_ROWS = TableSpec(
    "quarantined_customer_rows",
    f"{CUSTOMER_SNAPSHOTS.columns}, violations {VIOLATIONS_SCHEMA}",
    key=("row_id",),
    sparse=True,
)

LIVE_CATALOG = TableSpec(
    "live_products",
    f"{PRODUCTS.columns}, effective_at timestamp_ntz, change_id bigint",
    key=("product_id",),
).in_buckets()

INCOMPLETE_EDITS = TableSpec(
    "incomplete_edits", PRODUCT_CHANGES.columns, key=("change_id",)
)


def track_customer_history(snapshots: DataFrame) -> StreamJob:
    """Merge customer exports into the history and quarantine invalid rows.

    Each export must arrive in a single batch. The history records which exports have been
    merged, so this job can alternate with the batch merge, and replays are idempotent.
    """

    def process_batch(batch: MicroBatch) -> None:
        history = batch.warehouse.table(CUSTOMER_HISTORY).version()
        records = get_unmerged_records(history, batch.rows)
        batch.append(QUARANTINED_CUSTOMER_ROWS, records.filter(~F.col("well_formed")))
        valid_records = records.filter("well_formed")
        snapshot_times = (
            valid_records.select(F.unix_micros("snapshot_at")).distinct().collect()
        )
        merge_records(history, valid_records, [micros for (micros,) in snapshot_times])

    return StreamJob("customer_history", snapshots, process_batch, CUSTOMER_HISTORY)


def initialize_catalog(warehouse: Warehouse, product_history: DataFrame) -> None:
    """Seed the live catalogue from the current product versions if it does not exist yet."""
    version = warehouse.table(LIVE_CATALOG).version()
    if not version.number:
        current = current_versions(
            product_history, "product_id", *TRACKED, "valid_from"
        )
        current = current.withColumnRenamed("valid_from", "effective_at")
        version.replace(current.withColumn("change_id", F.lit(None)))


def _get_latest_product_states(states: DataFrame) -> DataFrame:
    """Return each product's latest state by `effective_at`; ties favour seed rows over edits."""
    order_by = ["effective_at", F.isnull("change_id"), "change_id"]
    return last_per_key(states, ["product_id"], order_by)


def track_catalog(edits: DataFrame) -> StreamJob:
    """Upsert the latest complete edit for each product, regardless of arrival order."""

    def process_batch(batch: MicroBatch) -> None:
        batch.append_new(
            INCOMPLETE_EDITS, batch.rows.filter(~is_complete_edit()).distinct()
        )
        states = (
            batch.rows.filter(is_complete_edit())
            .withColumnRenamed("changed_at", "effective_at")
            .select(LIVE_CATALOG.schema.names)
        )
        batch.fold(
            LIVE_CATALOG, _get_latest_product_states(states), _get_latest_product_states
        )

    return StreamJob("product_catalog", edits, process_batch, LIVE_CATALOG)
