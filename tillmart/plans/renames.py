"""Propagate customer and product name changes to the published fact and mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.operators.joins import split_by_keys
from tillmart.operators.rows import union_all
from tillmart.operators.sales import build_sales_fact, with_names
from tillmart.plans.mart import stage_mart
from tillmart.plans.outcome import LoadResult, report_findings
from tillmart.schemas import (
    CUSTOMERS,
    FACT_SALES,
    MART_SALES_DAILY,
    PRODUCTS,
    TableSpec,
)
from tillmart.session import materialize_as_files, small_tasks
from tillmart.storage.warehouse import Warehouse

RENAMED_SALES = TableSpec(
    "renamed_sales",
    f"{FACT_SALES.columns}, old_customer_name string, old_product_name string",
    key=FACT_SALES.key,
    sparse=True,
)

RENAMED_IDS = TableSpec(
    "renamed_ids",
    "dimension string, key_value string, old_name string, new_name string, sale_count bigint",
)

_DIMENSIONS = ("customer", "product")


def propagate_names(warehouse: Warehouse) -> LoadResult:
    """Update published sales with the current dimension names, or null where there is none.

    Only partitions with a renamed sale are rewritten. They are recorded in the fact's commit
    metadata, so the next run can recover from a failure before the mart commit. Returns the mart
    version and the number of name changes.
    """
    _sync_mart(warehouse)
    fact = warehouse.table(FACT_SALES).version()
    customers = warehouse.read(CUSTOMERS)
    products = warehouse.read(PRODUCTS)
    renamed = warehouse.table(RENAMED_SALES).version()
    renamed = renamed.draft(
        _find_renamed_sales(fact.read(), customers, products), gathered=True
    )
    change_count = 0
    if renamed.count():
        change_count = report_findings(
            warehouse, RENAMED_IDS, _summarize_renamed_ids(renamed.publish().read())
        )
        days = fact.table.partitions_of(renamed.read())
        updated = _with_new_names(fact.read(days), renamed.read(), customers, products)
        metadata = {"renamed": {"version": fact.number + 1, "days": days}}
        fact.draft(updated, days, gathered=True).publish(**metadata)
        _sync_mart(warehouse)
    return LoadResult(warehouse.table(MART_SALES_DAILY).version(), change_count)


def _sync_mart(warehouse: Warehouse) -> None:
    fact, mart = (
        warehouse.table(spec).version() for spec in (FACT_SALES, MART_SALES_DAILY)
    )
    last_rename = fact.notes.get("renamed")
    if last_rename and mart.notes.get("renamed_as_of") != last_rename["version"]:
        stage_mart(mart, fact, last_rename["days"]).publish(
            renamed_as_of=last_rename["version"]
        )


def _with_new_names(
    fact: DataFrame, renamed: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Update names in `fact`, rejoining only renamed IDs and keeping rows clustered by date."""
    ids = (renamed.filter(_is_renamed(dim)).select(f"{dim}_id") for dim in _DIMENSIONS)
    candidates, unaffected = split_by_keys(fact, *ids)
    sales = candidates.drop("customer_name", "product_name")
    return union_all(
        unaffected, build_sales_fact(sales, customers, products, gathered=True)
    )


def _find_renamed_sales(
    fact: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    previous = fact.withColumnsRenamed(
        {f"{dim}_name": f"old_{dim}_name" for dim in _DIMENSIONS}
    )
    enriched = with_names(previous, customers, products)
    return enriched.filter(_is_renamed("customer") | _is_renamed("product"))


def _is_renamed(dimension: str) -> Column:
    return ~F.col(f"{dimension}_name").eqNullSafe(F.col(f"old_{dimension}_name"))


def _summarize_renamed_ids(renamed: DataFrame) -> DataFrame:
    def summarize_dimension(dim: str) -> DataFrame:
        group_cols = (F.lit(dim), f"{dim}_id", f"old_{dim}_name", f"{dim}_name")
        counts = renamed.filter(_is_renamed(dim)).groupBy(*group_cols).count()
        return counts.toDF(*RENAMED_IDS.schema.names)

    return union_all(*map(summarize_dimension, _DIMENSIONS))


def mart_with_renames(warehouse: Warehouse) -> DataFrame:
    """Return the mart with a per-row `renamed_sales` count from the last run that had renames."""
    renamed = warehouse.read(RENAMED_SALES)
    grain = F.struct(*MART_SALES_DAILY.key)
    counts = renamed.groupBy(grain.alias("grain")).agg(
        F.count("*").alias("renamed_sales")
    )
    candidates, unaffected = split_by_keys(
        warehouse.read(MART_SALES_DAILY),
        renamed.filter(_is_renamed("customer")).select("customer_name"),
        renamed.filter(_is_renamed("product")).select("product_id"),
    )
    with small_tasks(warehouse.spark):
        with_counts = candidates.join(counts, grain == F.col("grain"), "left").drop(
            "grain"
        )
        with_counts = materialize_as_files(with_counts)
    return union_all(with_counts, unaffected).fillna({"renamed_sales": 0})
