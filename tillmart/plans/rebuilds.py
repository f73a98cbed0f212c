"""Rebuild date partitions of the fact and mart together, with the constraints of a full load.

Both tables are staged and audited before either is published. The mart holds the checkpoint and is
published last, so a rerun after a failure between the two commits rebuilds both.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions.clock import days_between
from tillmart.operators.joins import lookup_join, prefilter_for_batch
from tillmart.operators.rows import labels_where, union_all
from tillmart.operators.sales import FactSources
from tillmart.plans.fact import stage_fact, find_duplicate_order_ids
from tillmart.plans.mart import stage_mart
from tillmart.plans.outcome import LoadResult, report_findings
from tillmart.plans.progress import PendingRefresh
from tillmart.schemas import FACT_SALES, MART_SALES_DAILY, TableSpec
from tillmart.session import materialize_as_files, small_tasks
from tillmart.storage.table import TableVersion
from tillmart.storage.warehouse import Warehouse

REBUILD_FINDINGS = TableSpec(
    "rebuild_findings",
    "target string, rule string, order_date date, key_value string, row_count bigint",
    key=("target", "rule", "order_date", "key_value"),
)


def backfill(
    warehouse: Warehouse,
    sources: FactSources,
    start: date,
    end: date,
    strict: bool = False,
) -> LoadResult:
    """Rebuild the fact and mart from `start` to `end` inclusive and return the mart's result."""
    mart = warehouse.table(MART_SALES_DAILY).version()
    return _rebuild(warehouse, mart, sources, days_between(start, end), strict)


def catch_up(
    warehouse: Warehouse, sources: FactSources, strict: bool = False
) -> LoadResult:
    """Rebuild the fact and mart for dates with changed sales. The first run is a full build."""
    mart = warehouse.table(MART_SALES_DAILY).version()
    pending = PendingRefresh.of(mart, sources, "caught_up")
    if pending.mark == mart.notes.get("caught_up") and pending.days == set():
        warehouse.table(REBUILD_FINDINGS).version().commit([])
        return LoadResult(mart)
    return _rebuild(
        warehouse, mart, sources, pending.days, strict, caught_up=pending.mark
    )


def _rebuild(
    warehouse: Warehouse,
    current_mart: TableVersion,
    sources: FactSources,
    days: Collection | None,
    strict: bool,
    **metadata,
) -> LoadResult:
    fact = stage_fact(warehouse, sources, days)
    mart = stage_mart(current_mart, fact, days)
    finding_count = report_findings(
        warehouse, REBUILD_FINDINGS, rebuild_findings(fact, mart, days), strict
    )
    fact.publish()
    return LoadResult(mart.publish(**metadata), finding_count)


def rebuild_findings(
    fact: TableVersion, mart: TableVersion, days: Collection | None
) -> DataFrame:
    """Count rule violations on `days`, per order ID in the fact and per product in the mart."""
    with small_tasks(fact.table.spark):
        dup_ids = materialize_as_files(find_duplicate_order_ids(fact, days))
    sales, join_key = fact.read(days), ["order_id"]
    dup_rows = lookup_join(
        prefilter_for_batch(dup_ids, sales, join_key), dup_ids, join_key, "semi"
    )
    name_rules = {
        f"null_{name}": F.isnull(name) for name in ("customer_name", "product_name")
    }
    is_null_date = F.isnull("order_date")
    return union_all(
        _count_violations(FACT_SALES, sales, "order_id", **name_rules),
        _count_violations(
            FACT_SALES, dup_rows, "order_id", duplicate_order_id=F.lit(True)
        ),
        _count_violations(
            MART_SALES_DAILY,
            mart.read(days),
            "product_id",
            **name_rules,
            null_date=is_null_date,
        ),
    )


def _count_violations(
    target: TableSpec, rows: DataFrame, key: str, **rules: Column
) -> DataFrame:
    violations = rows.filter(reduce(or_, rules.values())).select(
        F.lit(target.name).alias("target"),
        F.explode(labels_where(rules)).alias("rule"),
        "order_date",
        F.col(key).alias("key_value"),
    )
    return violations.groupBy(*REBUILD_FINDINGS.key).agg(
        F.count("*").alias("row_count")
    )
