"""Publish the sales fact table, in full or for a date range."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.functions.clock import days_between
from tillmart.functions.money import total
from tillmart.operators.joins import prefilter_for_batch
from tillmart.operators.rows import isin_null_safe, labels_where, union_all
from tillmart.operators.sales import FactSources
from tillmart.plans.outcome import LoadResult, report_findings
from tillmart.quality.keys import find_duplicate_keys
from tillmart.schemas import FACT_SALES, TableSpec
from tillmart.storage.table import Table, TableVersion
from tillmart.storage.warehouse import Warehouse

FACT_FINDINGS = TableSpec(
    "fact_sales_findings",
    """problem string, order_id string, transaction_type string, customer_id string,
    product_id string""",
    sparse=True,
)


def find_duplicate_order_ids(
    fact: TableVersion, days: Collection | None = None
) -> DataFrame:
    """Return order IDs on `days` (default: all) that are duplicated anywhere in the fact table."""
    ids = fact.read().select("order_id", "order_date")
    if days is None:
        return find_duplicate_keys(ids, F.col("order_id")).select(
            F.col("key_value").alias("order_id")
        )
    is_duplicate = (F.count("*") > 1) & F.bool_or(
        isin_null_safe(F.col("order_date"), days)
    )
    grouped = prefilter_for_batch(fact.read(days), ids, ["order_id"]).groupBy(
        "order_id"
    )
    return (
        grouped.agg(is_duplicate.alias("is_reused"))
        .filter("is_reused")
        .select("order_id")
    )


def audit_fact(fact: TableVersion, days: Collection | None = None) -> DataFrame:
    """Find missing customer or product names and duplicate order IDs on the given dates."""
    problems = labels_where(
        {
            "no_customer_name": F.isnull("customer_name"),
            "no_product_name": F.isnull("product_name"),
        }
    )
    missing_names = fact.read(days).filter(
        F.isnull("customer_name") | F.isnull("product_name")
    )
    return union_all(
        missing_names.withColumn("problem", F.explode(problems)).select(
            FACT_FINDINGS.schema.names
        ),
        find_duplicate_order_ids(fact, days).withColumn(
            "problem", F.lit("order_id_used_twice")
        ),
    )


def stage_fact(
    warehouse: Warehouse, fact: DataFrame | FactSources, days: Collection | None = None
) -> TableVersion:
    """Stage an overwrite of the `days` partitions (default: all) from a DataFrame or sources."""
    version = warehouse.table(FACT_SALES).version()
    if isinstance(fact, FactSources):
        return version.draft(
            fact.fact_of_days(days, gathered=True), days, gathered=True
        )
    return version.draft(fact, days)


def publish_fact(
    warehouse: Warehouse,
    fact: DataFrame | FactSources,
    strict: bool = False,
    days: Collection | None = None,
) -> LoadResult:
    """Write, audit and then publish the fact table, or only its `days` partitions."""
    staged = stage_fact(warehouse, fact, days)
    finding_count = report_findings(
        warehouse, FACT_FINDINGS, audit_fact(staged, days), strict
    )
    return LoadResult(staged.publish(), finding_count)


def backfill_fact(
    warehouse: Warehouse,
    sources: FactSources,
    start: date,
    end: date,
    strict: bool = False,
) -> LoadResult:
    """Rebuild the partitions from `start` to `end` inclusive, leaving all others untouched."""
    return publish_fact(warehouse, sources, strict, days_between(start, end))


def revenue_by_version(fact: Table) -> DataFrame:
    """Return sale count and revenue per store and published version, for comparing loads."""
    numbers = fact.version_numbers() or [0]
    versions = (
        fact.version(n).read().withColumn("version_no", F.lit(n)) for n in numbers
    )
    return (
        union_all(*versions)
        .groupBy("version_no", "transaction_type", "store_id")
        .agg(F.count("*").alias("sale_count"), total("price").alias("revenue"))
        .withColumn("is_current", F.col("version_no") == numbers[-1])
    )
