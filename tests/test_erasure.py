"""Tests for erasing the PII of inactive customers. All personal data is synthetic."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    CustomerVersion,
    ProductVersion,
    StoreSale,
    WebOrder,
    at,
    write_tables,
)
from tests.compare import to_sorted_tuples
from tests.interference import stopped_at
from tillmart.operators.sales import build_daily_mart
from tillmart.plans.erasure import ERASED_CUSTOMERS, erase_inactive
from tillmart.plans.queries import erase_inactive_customers
from tillmart.schemas import (
    CUSTOMER_HISTORY,
    CUSTOMERS,
    FACT_SALES,
    MART_SALES_DAILY,
    OFFLINE_SALES,
    ONLINE_SALES,
    PRODUCT_HISTORY,
)

INACTIVE_DATE = date(2023, 6, 1)
PII_TABLES = (CUSTOMER_HISTORY, CUSTOMERS, FACT_SALES, MART_SALES_DAILY)


@pytest.fixture
def folder(tmp_path):
    versions = [
        CustomerVersion(
            "r1", "gone", "Secret", "secret@shop.test", valid_to=at("2023-02-01")
        ),
        CustomerVersion("r2", "gone", "Ada", "secret@shop.test"),
        CustomerVersion("r3", "just too early", "Secret"),
        CustomerVersion("r4", "closed", "Secret", valid_to=at("2024-05-01")),
        CustomerVersion("r5", "namesake"),
        CustomerVersion("r6", "returner"),
        CustomerVersion("r7", "edited", valid_from=at("2024-01-01")),
    ]
    buyers = ("gone", "just too early", "closed", "namesake", "stranger")
    store_sales = [
        StoreSale(buyer, customer_id=buyer, transaction_date=INACTIVE_DATE)
        for buyer in buyers
    ]
    store_sales.append(
        StoreSale("back", "S1", "returner", "P1", -1, -10, date(2024, 1, 1))
    )
    orders = [
        WebOrder("undated", "gone", order_date=None),
        WebOrder("before", "just too early", order_date=at("2023-12-31 23:59:59")),
        WebOrder("after", "namesake", order_date=at("2024-01-01")),
    ]
    histories = {CUSTOMER_HISTORY: versions, PRODUCT_HISTORY: [ProductVersion("r1")]}
    return write_tables(
        tmp_path / "in", {**histories, ONLINE_SALES: orders, OFFLINE_SALES: store_sales}
    )


def find_folders_with_pii(warehouse):
    files = Path(warehouse.root).rglob("part-*.parquet")
    return {
        str(path.parent)
        for path in files
        if "ecret" in str(pq.ParquetFile(path).read().to_pylist())
    }


def test_erases_only_inactive_customers_and_purges_their_pii_from_files(
    spark, warehouse, folder
):
    history = erase_inactive_customers(spark, folder, warehouse.root)
    assert to_sorted_tuples(
        history.select("record_id", "name", "email", "erased", "erased_sales")
    ) == [
        *((record_id, "ERASED", "ERASED", True, 2) for record_id in ("r1", "r2", "r3")),
        ("r4", "ERASED", "ERASED", True, 0),
        *(
            (record_id, "Ada", "ada@shop.test", False, 0)
            for record_id in ("r5", "r6", "r7")
        ),
    ]
    partition_df = warehouse.table(MART_SALES_DAILY).version().read([INACTIVE_DATE])
    orders = to_sorted_tuples(partition_df.select("customer_name", "total_order"))
    assert orders == [(None, 2), ("Ada", 1), ("ERASED", 2)]
    assert not find_folders_with_pii(warehouse)
    with pytest.raises(LookupError, match="retired"):
        warehouse.read_by_name("fact_sales", 1)


def test_rerun_completes_erasure_and_reports_files_from_other_runs(
    spark, warehouse, folder
):
    with stopped_at(ERASED_CUSTOMERS):
        erase_inactive_customers(spark, folder, warehouse.root)
    with stopped_at(MART_SALES_DAILY):
        erase_inactive(warehouse, datetime(2024, 1, 1))
    for _ in range(2):
        remaining_paths = erase_inactive(warehouse, datetime(2024, 1, 1))
        assert [warehouse.table(spec).version_numbers() for spec in PII_TABLES] == [
            [2]
        ] * 4
    assert set() < find_folders_with_pii(warehouse) <= set(remaining_paths)
    expected_mart = build_daily_mart(warehouse.read(FACT_SALES))
    assert to_sorted_tuples(warehouse.read(MART_SALES_DAILY)) == to_sorted_tuples(
        expected_mart
    )
