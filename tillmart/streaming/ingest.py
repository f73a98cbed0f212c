"""Streaming ingestion of the online and offline sales feeds.

Sales are deduplicated by id against both the sales stored before the stream started and the
stream's own table, so duplicates are detected however late they arrive. The ids are indexed in a
hash-bucketed table, and each batch reads only the buckets that its own ids hash to.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.operators.joins import exclude_existing_keys
from tillmart.plans.sales_loads import (
    QUARANTINE,
    faulty_records,
    parse_once,
    validate_files,
)
from tillmart.schemas import OFFLINE_SALES, ONLINE_FILES, ONLINE_SALES, TableSpec
from tillmart.session import materialize
from tillmart.sources.feeds import OFFLINE_FEED, ONLINE_FEED
from tillmart.streaming.runner import MicroBatch, StreamJob

INGESTED_ORDERS = replace(
    ONLINE_SALES,
    name="ingested_online_sales",
    columns=f"{ONLINE_SALES.columns}, file_id bigint",
)

INGESTED_STORE_SALES = replace(
    OFFLINE_SALES,
    name="ingested_offline_sales",
    columns=f"{OFFLINE_SALES.columns}, line_id bigint",
)

KNOWN_ORDER_IDS = TableSpec(
    "known_order_ids", "order_id string", ("order_id",)
).in_buckets()

KNOWN_TRANSACTION_IDS = TableSpec(
    "known_transaction_ids", "transaction_id string", ("transaction_id",)
).in_buckets()

QUARANTINED_FILES = TableSpec(
    "quarantined_files",
    f"{ONLINE_FILES.columns}, record_no int, field string, rule string, bad_value string",
    key=("file_id",),
    sparse=True,
)


def _append_new_sales(
    batch: MicroBatch,
    sales: DataFrame,
    existing: DataFrame,
    target: TableSpec,
    id_spec: TableSpec,
) -> None:
    """Append sales with unseen ids, then add their ids to the index.

    The ids are committed after the sales so that a replay identifies the same sales as new.
    """
    index = batch.warehouse.table(id_spec).version()
    if not index.number:
        ingested = batch.warehouse.read(target)
        index = index.replace(
            existing.select(*id_spec.key).union(ingested.select(*id_spec.key))
        )
    sales = materialize(sales.withColumnRenamed("received_at", "created_at"))
    new_sales = materialize(
        exclude_existing_keys(
            sales, index.read(index.table.partitions_of(sales)), id_spec.key
        )
    )
    batch.append(target, new_sales)
    batch.append(id_spec, new_sales)


def ingest_online(files: DataFrame, existing_sales: DataFrame) -> StreamJob:
    """Accept or quarantine each JSON file as a whole, and append deduplicated new orders."""

    def process_batch(batch: MicroBatch) -> None:
        records = ONLINE_FEED.records(batch.rows)
        accepted, rejected = validate_files(ONLINE_FEED, records, F.col("violations"))
        batch.append(QUARANTINED_FILES, batch.rows.join(rejected, "file_id"))
        orders = ONLINE_FEED.first_sent(accepted)
        _append_new_sales(
            batch, orders, existing_sales, INGESTED_ORDERS, KNOWN_ORDER_IDS
        )

    return StreamJob("online_ingest", files, process_batch, INGESTED_ORDERS)


def ingest_offline(lines: DataFrame, existing_sales: DataFrame) -> StreamJob:
    """Quarantine invalid CSV lines individually, and append deduplicated new store sales."""

    def process_batch(batch: MicroBatch) -> None:
        records = parse_once(OFFLINE_FEED, batch.rows)
        batch.append_new(QUARANTINE, faulty_records(records))
        sales = OFFLINE_FEED.first_sent(records).withColumnRenamed(
            "record_no", "line_id"
        )
        _append_new_sales(
            batch, sales, existing_sales, INGESTED_STORE_SALES, KNOWN_TRANSACTION_IDS
        )

    return StreamJob("offline_ingest", lines, process_batch, INGESTED_STORE_SALES)
