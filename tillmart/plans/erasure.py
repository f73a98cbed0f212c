"""Enforce data retention by erasing inactive customers' names and emails, preserving all sales.

Each step checks its table for remaining work, so the erasure is idempotent: a rerun completes an
interrupted run and is a no-op after a successful one.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions.clock import to_business_time
from tillmart.operators.joins import lookup_join, split_by_keys
from tillmart.operators.rows import union_all
from tillmart.plans.mart import stage_mart
from tillmart.plans.progress import published_sources
from tillmart.schemas import (
    CUSTOMER_HISTORY,
    CUSTOMERS,
    FACT_SALES,
    MART_SALES_DAILY,
    TableSpec,
)
from tillmart.session import materialize_as_files, small_tasks
from tillmart.storage.merge import append_new, require_same_rows
from tillmart.storage.table import TableVersion
from tillmart.storage.warehouse import Warehouse

_log = logging.getLogger("tillmart")

ERASED = "ERASED"

ERASED_CUSTOMERS = TableSpec(
    "erased_customers", "customer_id string", key=("customer_id",)
)


def find_inactive_customers(
    history: DataFrame, sales: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return customer IDs in `history` with no new version, purchase or return since `cutoff`."""
    since = to_business_time(cutoff)
    active = union_all(
        history.filter(F.col("valid_from") >= since),
        sales.filter(F.col("sold_at") >= since),
    )
    all_customers, active = (
        df.select("customer_id").distinct() for df in (history, active)
    )
    return all_customers.join(active, "customer_id", "left_anti")


def erase_inactive(warehouse: Warehouse, cutoff: datetime) -> list[str]:
    """Erase inactive customers' PII from the history, dimension, fact and mart, one commit each.

    Earlier versions of a modified table become unreadable. Their files are deleted only if this
    run wrote them. Locations written by other runs are returned for their owner to clean up.
    """
    history = warehouse.read(CUSTOMER_HISTORY)
    sales = published_sources(warehouse).sales()
    with small_tasks(warehouse.spark):
        inactive = materialize_as_files(find_inactive_customers(history, sales, cutoff))
    append_new(warehouse.table(ERASED_CUSTOMERS).version(), inactive)

    for spec in (CUSTOMER_HISTORY, CUSTOMERS):
        version = warehouse.table(spec).version()
        erased = _erase_personal_data(version.read(), inactive, "name", "email")
        if not erased.filter("changed").isEmpty():
            version.draft(erased).publish_alone()
    fact = _erase_from_fact(warehouse.table(FACT_SALES).version(), inactive)
    _erase_from_mart(warehouse.table(MART_SALES_DAILY).version(), fact)

    tables = map(
        warehouse.table, (CUSTOMER_HISTORY, CUSTOMERS, FACT_SALES, MART_SALES_DAILY)
    )
    remaining = [location for table in tables for location in table.discard_unused()]
    if remaining:
        _log.warning(
            "%d unused folders from other runs may hold erased values", len(remaining)
        )
    return remaining


def _erase_personal_data(
    df: DataFrame, inactive: DataFrame, *pii_cols: str
) -> DataFrame:
    """Mask `pii_cols` for inactive customers and flag modified rows in a `changed` column."""
    flagged = lookup_join(
        df, inactive.withColumn("is_inactive", F.lit(True)), ["customer_id"]
    )
    needs_mask = {
        name: F.col("is_inactive") & (F.col(name) != ERASED) for name in pii_cols
    }
    masked = {
        name: F.when(needs_mask[name], ERASED).otherwise(F.col(name))
        for name in pii_cols
    }
    return flagged.withColumns(
        {"changed": F.array_max(F.array(*needs_mask.values())), **masked}
    )


def _erase_from_fact(fact: TableVersion, inactive: DataFrame) -> TableVersion:
    """Mask inactive customers' names, shuffling only candidate rows and copying the rest."""
    candidates, _ = split_by_keys(fact.read(), inactive)
    changed = _erase_personal_data(candidates, inactive, "customer_name").filter(
        "changed"
    )
    if not (days := fact.table.partitions_of(changed)):
        return fact
    candidates, unaffected = split_by_keys(fact.read(days), inactive)
    erased = _erase_personal_data(candidates, inactive, "customer_name").select(
        unaffected.columns
    )
    updated = union_all(unaffected, erased.hint("rebalance", "order_date"))
    staged = fact.draft(updated, days, gathered=True)
    _require_same_totals(
        fact.read(days), staged.read(days), F.lit(1), "quantity", "price"
    )
    return staged.publish_alone(erased_in=fact.number + 1)


def _erase_from_mart(mart: TableVersion, fact: TableVersion) -> None:
    erasure_version = fact.notes.get("erased_in")
    if not mart.has_files or mart.notes.get("erased_in") == erasure_version:
        return
    days = fact.table.partitions_of(
        fact.read().filter(F.col("customer_name") == ERASED)
    )
    staged = stage_mart(mart, fact, days)
    measures = ("total_order", "total_quantity", "total_price_paid")
    _require_same_totals(mart.read(), staged.read(), *measures)
    staged.publish_alone(erased_in=erasure_version)


def _require_same_totals(
    before: DataFrame, after: DataFrame, *measures: Column | str
) -> None:
    sums = [F.sum(measure).alias(f"sum_{i}") for i, measure in enumerate(measures)]
    require_same_rows(*(df.groupBy("order_date").agg(*sums) for df in (before, after)))


def history_with_erasures(warehouse: Warehouse) -> DataFrame:
    """Return the customer history with an `erased` flag and `erased_sales` count per customer."""
    erased = warehouse.read(ERASED_CUSTOMERS).withColumn("erased", F.lit(True))
    sales = warehouse.read(FACT_SALES).filter(F.col("customer_name") == ERASED)
    counts = sales.groupBy("customer_id").agg(F.count("*").alias("erased_sales"))
    history = warehouse.read(CUSTOMER_HISTORY)
    return (
        lookup_join(
            history, erased.join(counts, "customer_id", "full"), ["customer_id"]
        )
        .select(*history.columns, "erased", "erased_sales")
        .fillna({"erased": False, "erased_sales": 0})
    )
