"""Export stored sales for downstream systems: web orders as JSON, store sales as CSV."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.functions.text import LOSSLESS_JSON_OPTIONS
from tillmart.operators.rows import union_all
from tillmart.operators.sales import OFFLINE, ONLINE
from tillmart.schemas import OFFLINE_SALES, ONLINE_SALES, TableSpec
from tillmart.session import run_concurrently
from tillmart.storage.merge import require_same_rows
from tillmart.storage.warehouse import Warehouse

JSON_EXPORT = TableSpec(
    "online_sales_json",
    """order_id string, customer_id string, product_id string, quantity int, price decimal(18,2),
    order_date timestamp""",
    file_format="json",
    file_options={**LOSSLESS_JSON_OPTIONS, "mode": "FAILFAST"},
)

# Spark's CSV defaults trim whitespace, escape with a backslash, end a record at any line break,
# and drop a NUL character adjacent to a quote.
CSV_EXPORT = TableSpec(
    "offline_sales_csv",
    """transaction_id string, store_id string, customer_id string, product_id string,
    quantity int, price decimal(18,2), transaction_date date""",
    file_format="csv",
    file_options={
        "header": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        "quoteAll": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
)


def export_table(
    warehouse: Warehouse, source: TableSpec, export: TableSpec
) -> DataFrame:
    """Stage an export and replace the previous one only if it round-trips without data loss."""
    table = warehouse.table(export)
    source_df = warehouse.read(source).select(export.schema.names)
    staged = table.version().draft(source_df)
    # CSV cannot distinguish empty strings from nulls, and sales string columns are never null.
    exported_df = staged.read().fillna("")
    require_same_rows(source_df, exported_df)
    staged.publish()
    return exported_df


def export_channels(warehouse: Warehouse) -> DataFrame:
    """Export both sales tables and return all sales as read back from the exported files."""
    online, offline = run_concurrently(
        warehouse.spark,
        partial(export_table, warehouse, ONLINE_SALES, JSON_EXPORT),
        partial(export_table, warehouse, OFFLINE_SALES, CSV_EXPORT),
    )
    offline = offline.withColumnRenamed("transaction_id", "order_id")
    return union_all(
        online.withColumn("transaction_type", F.lit(ONLINE)),
        offline.withColumn("transaction_type", F.lit(OFFLINE)),
    ).select(
        "transaction_type",
        "order_id",
        "store_id",
        "customer_id",
        "product_id",
        "quantity",
        "price",
        "order_date",
        "transaction_date",
    )
