"""Small input rows for tests. All people, addresses and sales in them are made up."""

import json
from collections import namedtuple
from datetime import date, datetime
from decimal import Decimal
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillmart import schemas

BUSINESS_TIMEZONE = ZoneInfo("Asia/Jakarta")

INPUT_TABLES = (
    *schemas.STORED_TABLES,
    schemas.ONLINE_FILES,
    schemas.OFFLINE_LINES,
    schemas.CUSTOMER_SNAPSHOTS,
    schemas.PRODUCT_CHANGES,
)

CSV_HEADER = (
    "store_id,transaction_id,customer_id,product_id,quantity,price,transaction_date"
)


def at(text):
    """The instant at which the shop's clock shows `text`."""
    return datetime.fromisoformat(text).replace(tzinfo=BUSINESS_TIMEZONE)


def _row_type(type_name, key, /, **defaults):
    return namedtuple(type_name, [key, *defaults], defaults=defaults.values())


_SALE_DEFAULTS = {
    "customer_id": "C1",
    "product_id": "P1",
    "quantity": 1,
    "price": Decimal(10),
}
_RECEIVED_AT = at("2025-02-04")

WebOrder = _row_type(
    "WebOrder",
    "order_id",
    **_SALE_DEFAULTS,
    order_date=at("2024-06-01 12:00"),
    created_at=at("2024-06-02"),
)
StoreSale = _row_type(
    "StoreSale",
    "transaction_id",
    store_id="S1",
    **_SALE_DEFAULTS,
    transaction_date=date(2024, 6, 1),
    created_at=at("2024-06-02"),
)
CustomerVersion = _row_type(
    "CustomerVersion",
    "record_id",
    customer_id="C1",
    name="Ada",
    email="ada@shop.test",
    registration_date=None,
    valid_from=at("2023-01-01"),
    valid_to=None,
)
ProductVersion = _row_type(
    "ProductVersion",
    "record_id",
    product_id="P1",
    product_name="Green tea",
    category="Drinks",
    price=Decimal(10),
    valid_from=datetime(2023, 1, 1),
    valid_to=None,
)
JsonFile = _row_type("JsonFile", "file_id", received_at=_RECEIVED_AT, body="[]")
CsvLine = _row_type(
    "CsvLine",
    "line_id",
    file_id=1,
    received_at=_RECEIVED_AT,
    header_text=CSV_HEADER,
    line_text=None,
)
Listing = _row_type(
    "Listing",
    "row_id",
    snapshot_at=at("2025-01-10"),
    customer_id="C1",
    name="Ada",
    email="ada@shop.test",
    registration_date="2022-05-06 07:08:09",
)
Edit = _row_type(
    "Edit",
    "change_id",
    product_id="P1",
    product_name="Green tea",
    category="Drinks",
    price=Decimal(10),
    changed_at=datetime(2025, 1, 10),
    received_at=_RECEIVED_AT,
)


def make_json_order(order_id, **changes):
    """A well-formed web order, but for `changes`."""
    when = "2025-02-03 21:40:05 +0700"
    return {
        "order_id": order_id,
        **_SALE_DEFAULTS,
        "price": 10,
        "order_date": when,
        **changes,
    }


def json_file(file_id, *orders):
    return JsonFile(file_id, body=json.dumps(orders))


def make_csv_line(transaction_id, **changes):
    """A well-formed line under `HEADER`, but for `changes`."""
    sale = {"store_id": "S1", "transaction_id": transaction_id, **_SALE_DEFAULTS}
    return ",".join(
        map(str, {**sale, "transaction_date": "2025-02-03", **changes}.values())
    )


def csv_line(line_id, file_id, transaction_id, **changes):
    return CsvLine(line_id, file_id, line_text=make_csv_line(transaction_id, **changes))


def _to_arrow_table(columns, rows):
    declared = StructType.fromDDL(getattr(columns, "columns", columns))
    schema = to_arrow_schema(declared.toNullable())
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def frame(columns, rows):
    """A DataFrame of tuples in the columns of a table spec or of a DDL text."""
    declared = StructType.fromDDL(getattr(columns, "columns", columns))
    return SparkSession.active().createDataFrame(
        _to_arrow_table(columns, rows), declared.toNullable()
    )


def write_tables(folder, tables):
    """Add one file of rows to each of the given input tables, and return their folder."""
    for spec, rows in tables.items():
        table = folder / f"{spec.name}.parquet"
        table.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(spec, rows),
            table / f"part-{len(list(table.iterdir()))}.parquet",
        )
    return str(folder)
