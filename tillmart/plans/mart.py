"""Publish the daily sales mart in full, for a date range or incrementally."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.functions.clock import days_between
from tillmart.operators.rows import labels_where, all_not_null
from tillmart.operators.sales import (
    FactSources,
    build_daily_mart,
    build_mart_from_partitioned_fact,
)
from tillmart.plans.outcome import LoadResult, report_findings
from tillmart.plans.progress import PendingRefresh
from tillmart.schemas import FACT_SALES, MART_SALES_DAILY, TableSpec
from tillmart.storage.table import TableVersion
from tillmart.storage.warehouse import Warehouse

MART_FINDINGS = TableSpec(
    "mart_sales_daily_findings",
    f"null_columns array<string>, {MART_SALES_DAILY.columns}",
    sparse=True,
)

# Fact data can be passed as a DataFrame, a stored table version, or its upstream sources.
Fact = DataFrame | TableVersion | FactSources

_EXPECTED_COLUMNS = ("order_date", "product_name", "customer_name")

# Up to this size, shuffling a stored fact table is cheaper than opening its files several times.
_SMALL_FACT_BYTES = 32 * 1024 * 1024


def audit_mart(mart: DataFrame) -> DataFrame:
    """Return mart rows with a null order date, product name or customer name."""
    null_cols = labels_where({name: F.isnull(name) for name in _EXPECTED_COLUMNS})
    return mart.filter(~all_not_null(*_EXPECTED_COLUMNS)).withColumn(
        "null_columns", null_cols
    )


def stage_mart(mart: TableVersion, fact: Fact, days: Collection | None) -> TableVersion:
    """Stage a mart version with the `days` partitions (all if `None`) rebuilt from `fact`."""
    if isinstance(fact, FactSources):
        mart_df = fact.mart_of_days(days)
    elif not isinstance(fact, TableVersion):
        mart_df = build_daily_mart(fact)
    elif fact.loaded_bytes() <= _SMALL_FACT_BYTES:
        mart_df = build_daily_mart(fact.read(days))
    else:
        mart_df = build_mart_from_partitioned_fact(fact.read(days))
    return mart.draft(mart_df, days, gathered=True)


def publish_mart(warehouse: Warehouse, fact: Fact, strict: bool = False) -> LoadResult:
    """Aggregate `fact` into the daily mart, then write, audit and publish it."""
    version = warehouse.table(MART_SALES_DAILY).version()
    return _publish_days(
        warehouse, version, fact, None, strict, refreshed=None, caught_up=None
    )


def backfill_mart(
    warehouse: Warehouse, start: date, end: date, strict: bool = False
) -> LoadResult:
    """Rebuild `start` to `end` inclusive, reading only those partitions of the published fact."""
    version = warehouse.table(MART_SALES_DAILY).version()
    days = days_between(start, end)
    return _publish_days(
        warehouse, version, warehouse.table(FACT_SALES).version(), days, strict
    )


def refresh_mart(
    warehouse: Warehouse, sources: FactSources, strict: bool = False
) -> LoadResult:
    """Recompute dates with sales loaded since the last refresh. The first run is a full build."""
    version = warehouse.table(MART_SALES_DAILY).version()
    pending = PendingRefresh.of(version, sources, "refreshed")
    if pending.mark == version.notes.get("refreshed") and pending.days == set():
        return LoadResult(version)
    return _publish_days(
        warehouse, version, sources, pending.days, strict, refreshed=pending.mark
    )


def _publish_days(
    warehouse: Warehouse,
    version: TableVersion,
    fact: Fact,
    days: Collection | None,
    strict: bool,
    **metadata,
) -> LoadResult:
    staged = stage_mart(version, fact, days)
    finding_count = report_findings(
        warehouse, MART_FINDINGS, audit_mart(staged.read(days)), strict
    )
    return LoadResult(staged.publish(**metadata), finding_count)
