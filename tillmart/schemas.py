"""Schemas, keys and storage layouts for the raw inputs and the eight mart tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillmart.functions.clock import local_date, month_start


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, DDL schema, key and storage layout.

    Attributes:
        partition_by: Partition column, either part of the schema or computed by
            `derive_partition`.
        sparse: Whether the table holds a few rows filtered from large scans. These are
            consolidated before writing to avoid one small file per scan task.
        free_text: User-entered columns of unbounded length.
        sort_by: Columns to sort by within each partition's files, for better compression.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    derive_partition: Callable[[], Column] | None = None
    sparse: bool = False
    free_text: tuple[str, ...] = ()
    file_format: str = "parquet"
    file_options: Mapping[str, str] = field(default_factory=dict)
    sort_by: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def layout(self) -> dict:
        """Return the constructor arguments a reader needs to rebuild this spec."""
        return {
            "columns": " ".join(self.columns.split()),
            "partition_by": self.partition_by,
            "file_format": self.file_format,
            "file_options": self.file_options,
        }

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns. A null in a non-nullable column fails the job."""

        def cast_and_validate(column: StructField) -> Column:
            value = F.col(column.name).cast(column.dataType)
            if not column.nullable:
                value = F.coalesce(
                    value, F.raise_error(f"{self.name}.{column.name} is null")
                )
            return value.alias(column.name)

        return df.select(*map(cast_and_validate, self.schema))

    def partition(self) -> Column:
        return (
            self.derive_partition()
            if self.derive_partition
            else F.col(self.partition_by)
        )

    def in_buckets(self, num_buckets: int = 64) -> TableSpec:
        """Return a copy hash-partitioned by key, so a small set of keys touches few partitions."""
        return replace(
            self,
            partition_by="bucket",
            derive_partition=lambda: F.pmod(F.xxhash64(*self.key), num_buckets),
        )


ONLINE_FILES = TableSpec(
    "online_files",
    "file_id bigint not null, received_at timestamp not null, body string",
    key=("file_id",),
)

OFFLINE_LINES = TableSpec(
    "offline_lines",
    """line_id bigint not null, file_id bigint not null, received_at timestamp not null,
    header_text string not null, line_text string""",
)

CUSTOMER_SNAPSHOTS = TableSpec(
    "customer_snapshots",
    """row_id bigint not null, snapshot_at timestamp not null, customer_id string, name string,
    email string, registration_date string""",
    key=("row_id",),
)

PRODUCT_CHANGES = TableSpec(
    "product_changes",
    """change_id bigint not null, product_id string, product_name string, category string,
    price decimal(18,2), changed_at timestamp_ntz, received_at timestamp not null""",
)

# In all sales tables `price` is the line total; only a product's price is per unit.
ONLINE_SALES = TableSpec(
    "online_sales",
    """order_id string not null, customer_id string not null, product_id string not null,
    quantity int not null, price decimal(18,2) not null, order_date timestamp,
    created_at timestamp""",
    key=("order_id",),
    partition_by="sale_month",
    derive_partition=lambda: month_start(local_date("order_date")),
)

OFFLINE_SALES = TableSpec(
    "offline_sales",
    """transaction_id string not null, store_id string not null, customer_id string not null,
    product_id string not null, quantity int not null, price decimal(18,2) not null,
    transaction_date date, created_at timestamp""",
    key=("transaction_id",),
    partition_by="sale_month",
    derive_partition=lambda: month_start("transaction_date"),
)

# The partition of a history table that holds its open versions.
OPEN_PARTITION = (True,)

# Open and closed versions are partitioned separately, so a merge never rewrites closed versions.
CUSTOMER_HISTORY = TableSpec(
    "customer_history",
    """record_id string not null, customer_id string not null, name string not null,
    email string not null, registration_date timestamp, valid_from timestamp,
    valid_to timestamp""",
    key=("record_id",),
    partition_by="is_open",
    derive_partition=lambda: F.col("valid_to").isNull(),
)

PRODUCT_HISTORY = TableSpec(
    "product_history",
    """record_id string not null, product_id string not null, product_name string not null,
    category string not null, price decimal(18,2) not null, valid_from timestamp_ntz,
    valid_to timestamp_ntz""",
    key=("record_id",),
    partition_by="is_open",
    derive_partition=lambda: F.col("valid_to").isNull(),
)

CUSTOMERS = TableSpec(
    "customers",
    """customer_id string not null, name string not null, email string not null,
    registration_date timestamp""",
    key=("customer_id",),
    free_text=("name", "email"),
)

PRODUCTS = TableSpec(
    "products",
    """product_id string not null, product_name string not null, category string not null,
    price decimal(18,2) not null""",
    key=("product_id",),
    free_text=("product_name",),
)

FACT_SALES = TableSpec(
    "fact_sales",
    """order_id string not null, customer_id string not null, customer_name string,
    product_id string not null, product_name string, quantity int not null,
    price decimal(18,2) not null, transaction_type string not null, store_id string not null,
    order_date date""",
    key=("transaction_type", "order_id"),
    partition_by="order_date",
    free_text=("customer_name", "product_name"),
    sort_by=("product_id",),
)

MART_SALES_DAILY = TableSpec(
    "mart_sales_daily",
    """order_date date, product_id string not null, product_name string, customer_name string,
    transaction_type string not null, store_id string not null, total_quantity bigint not null,
    total_price_paid decimal(28,2) not null, total_order bigint not null""",
    key=(
        "order_date",
        "product_id",
        "product_name",
        "customer_name",
        "transaction_type",
        "store_id",
    ),
    partition_by="order_date",
    free_text=("customer_name", "product_name"),
    sort_by=("product_id",),
)

STORED_TABLES = (ONLINE_SALES, OFFLINE_SALES, CUSTOMER_HISTORY, PRODUCT_HISTORY)
DERIVED_TABLES = (CUSTOMERS, PRODUCTS, FACT_SALES, MART_SALES_DAILY)
