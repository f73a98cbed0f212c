"""Tests for partial rebuilds and table adoption: partition pruning, findings and strict mode."""

from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from tests.builders import (
    CustomerVersion,
    ProductVersion,
    StoreSale,
    WebOrder,
    at,
    frame,
    write_tables,
)
from tests.compare import column, to_sorted_tuples
from tests.interference import stopped_at
from tests.test_fact_and_mart import FIRST, SECOND, THIRD, make_sources
from tillmart.functions.clock import LoadWindow
from tillmart.operators.sales import build_daily_mart
from tillmart.plans.adoption import adopt_tables
from tillmart.plans.compaction import compact
from tillmart.plans.fact import FACT_FINDINGS, backfill_fact
from tillmart.plans.mart import MART_FINDINGS, backfill_mart, refresh_mart
from tillmart.plans.outcome import PublishRefused
from tillmart.plans.progress import published_sources
from tillmart.plans.queries import default_window_sales
from tillmart.plans.rebuilds import REBUILD_FINDINGS, backfill, catch_up
from tillmart.plans.renames import RENAMED_IDS, mart_with_renames, propagate_names
from tillmart.schemas import (
    CUSTOMER_HISTORY,
    CUSTOMERS,
    FACT_SALES,
    MART_SALES_DAILY,
    OFFLINE_SALES,
    ONLINE_SALES,
    PRODUCT_HISTORY,
    PRODUCTS,
)
from tillmart.sources.inputs import Inputs

SECOND_LOAD_AT = at("2024-07-01")
OLD_SALES = [WebOrder("A"), StoreSale("old orphan", customer_id="C9")]
NEW_SALES = [
    StoreSale("A", transaction_date=SECOND, created_at=SECOND_LOAD_AT),
    StoreSale("B", product_id="P9", transaction_date=SECOND, created_at=SECOND_LOAD_AT),
    StoreSale("C", transaction_date=None, created_at=SECOND_LOAD_AT),
]
SECOND_DAY_FINDINGS = [
    ("fact_sales", "duplicate_order_id", SECOND, "A", 1),
    ("fact_sales", "null_product_name", SECOND, "B", 1),
    ("mart_sales_daily", "null_product_name", SECOND, "P9", 1),
]


def version_numbers(warehouse):
    return [
        warehouse.table(spec).version().number
        for spec in (FACT_SALES, MART_SALES_DAILY)
    ]


def write_dimensions(warehouse, customers, products):
    customer_rows = [
        (customer_id, name, "", None) for customer_id, name in customers.items()
    ]
    warehouse.write(CUSTOMERS, frame(CUSTOMERS, customer_rows))
    warehouse.write(
        PRODUCTS, frame(PRODUCTS, [(*product, "", 1) for product in products.items()])
    )


def test_single_day_scans_only_its_month_and_open_version_partitions(spark, warehouse):
    days = [date(2024, month, 5) for month in (5, 6, 7)]
    tables = {
        ONLINE_SALES: [WebOrder(str(day), order_date=at(str(day))) for day in days],
        OFFLINE_SALES: [StoreSale(f"T{day}", transaction_date=day) for day in days],
        CUSTOMER_HISTORY: [
            CustomerVersion("r1"),
            CustomerVersion("r0", valid_to=SECOND_LOAD_AT),
        ],
        PRODUCT_HISTORY: [
            ProductVersion("r1"),
            ProductVersion("r0", valid_to=SECOND_LOAD_AT),
        ],
    }
    for spec, rows in tables.items():
        warehouse.write(spec, frame(spec, rows))

    def get_input_partitions(df):
        return sorted(Path(path).parent.name for path in df.inputFiles())

    june = ["sale_month=2024-06-01"] * 2
    fact_from_history_df = (
        Inputs(spark, warehouse.root).fact_sources().fact_of_days([days[1]])
    )
    assert get_input_partitions(fact_from_history_df) == ["is_open=true"] * 2 + june
    assert (
        get_input_partitions(published_sources(warehouse).fact_of_days([days[1]]))
        == june
    )
    window_df = default_window_sales(
        spark, warehouse.root, LoadWindow(at("2024-06-05 06:00"))
    )
    assert (get_input_partitions(window_df), window_df.count()) == (june, 2)


def test_partial_rebuilds_scope_findings_to_rebuilt_dates_and_respect_strict_mode(
    warehouse,
):
    catch_up(warehouse, make_sources(*OLD_SALES))
    refresh_mart(warehouse, make_sources(*OLD_SALES))
    new_sources = make_sources(*OLD_SALES, *NEW_SALES)
    rebuilds = {
        FACT_FINDINGS: lambda strict: backfill_fact(
            warehouse, new_sources, SECOND, THIRD, strict
        ),
        MART_FINDINGS: lambda strict: refresh_mart(warehouse, new_sources, strict),
    }
    for findings_spec, rebuild in rebuilds.items():
        before = version_numbers(warehouse)
        with pytest.raises(PublishRefused):
            rebuild(strict=True)
        assert (version_numbers(warehouse), warehouse.read(findings_spec).count()) == (
            before,
            2,
        )
        assert rebuild(strict=False).findings == 2
    with pytest.raises(PublishRefused):
        backfill_mart(warehouse, SECOND, THIRD, strict=True)
    assert backfill_mart(warehouse, THIRD, THIRD, strict=True).findings == 0


def test_fact_and_mart_are_consistent_after_rejected_or_retried_rebuild(warehouse):
    catch_up(warehouse, make_sources(*OLD_SALES))
    new_sources = make_sources(*OLD_SALES, *NEW_SALES)
    with pytest.raises(PublishRefused):
        backfill(warehouse, new_sources, SECOND, THIRD, strict=True)
    assert to_sorted_tuples(warehouse.read(REBUILD_FINDINGS)) == SECOND_DAY_FINDINGS
    with pytest.raises(PublishRefused):
        catch_up(warehouse, new_sources, strict=True)
    assert version_numbers(warehouse) == [1, 1]

    with stopped_at(MART_SALES_DAILY):
        catch_up(warehouse, new_sources)
    assert to_sorted_tuples(
        catch_up(warehouse, new_sources).read()
    ) == to_sorted_tuples(build_daily_mart(new_sources.fact()))
    null_date_finding = ("mart_sales_daily", "null_date", None, "P1", 1)
    assert to_sorted_tuples(warehouse.read(REBUILD_FINDINGS)) == sorted(
        [*SECOND_DAY_FINDINGS, null_date_finding]
    )
    assert to_sorted_tuples(warehouse.read(FACT_SALES)) == to_sorted_tuples(
        new_sources.fact()
    )

    before = version_numbers(warehouse)
    catch_up(warehouse, new_sources, strict=True)
    assert (
        version_numbers(warehouse) == before
        and warehouse.read(REBUILD_FINDINGS).isEmpty()
    )


def test_catch_up_detects_appended_and_corrected_dates_from_commits(
    warehouse, tmp_path
):
    january, may = date(2024, 1, 5), date(2024, 5, 5)
    june_sales = [StoreSale("A"), StoreSale("B", transaction_date=SECOND)]
    existing_tables = {
        OFFLINE_SALES: [*june_sales, StoreSale("C", transaction_date=january)]
    }
    data_dir = write_tables(tmp_path / "old", existing_tables)
    sales_table = warehouse.table(OFFLINE_SALES).create(
        adopt=f"{data_dir}/offline_sales.parquet"
    )
    old_version = catch_up(warehouse, published_sources(warehouse)).version

    corrected_df = frame(
        OFFLINE_SALES, [june_sales[0], june_sales[1]._replace(transaction_date=THIRD)]
    )
    corrected_version = sales_table.version().replace_partitions(corrected_df, [FIRST])
    corrected_version.append(
        frame(OFFLINE_SALES, [StoreSale("D", transaction_date=may, created_at=None)])
    )
    new_version = catch_up(warehouse, published_sources(warehouse)).version
    assert column(new_version.read_beyond(old_version), "order_date") == [may, THIRD]
    assert column(new_version.read(), "order_date") == [january, may, FIRST, THIRD]

    compact(sales_table)
    noop_version = catch_up(warehouse, published_sources(warehouse)).version
    assert set(noop_version.folders) == set(new_version.folders)
    assert noop_version.notes["caught_up"] == {
        "versions": [0, sales_table.version().number]
    }


def test_catch_up_handles_sale_date_beyond_year_9999(warehouse):
    catch_up(warehouse, make_sources(*OLD_SALES))
    last_hour = datetime(9999, 12, 31, 23, tzinfo=UTC)
    new_sources = make_sources(
        *OLD_SALES,
        WebOrder("placeholder", order_date=last_hour, created_at=SECOND_LOAD_AT),
    )
    years_df = (
        catch_up(warehouse, new_sources).read().selectExpr("year(order_date) as year")
    )
    assert column(years_df, "year") == [2024, 2024, 10_000]


def test_name_propagation_to_fact_and_mart_is_idempotent_after_interruption(warehouse):
    sales = [
        StoreSale(customer_id, customer_id=customer_id)
        for customer_id in ("C1", "C2", "C3")
    ]
    sales.append(StoreSale("kept", transaction_date=SECOND))
    sales.append(StoreSale("undated", product_id="P2", transaction_date=None))
    warehouse.write(OFFLINE_SALES, frame(OFFLINE_SALES, sales))
    write_dimensions(warehouse, {"C1": "Ada", "C2": "Ida"}, {"P1": "Tea", "P2": "Jam"})
    old_version = catch_up(warehouse, published_sources(warehouse)).version

    write_dimensions(warehouse, {"C1": "Ada", "C2": "Ada", "C3": "Uma"}, {"P1": "Tea"})
    with stopped_at(MART_SALES_DAILY):
        propagate_names(warehouse)
    for _ in range(2):
        new_version = propagate_names(warehouse).version
        assert version_numbers(warehouse) == [2, 2]
    assert SECOND not in column(new_version.read_beyond(old_version), "order_date")
    columns = [
        "order_date",
        "customer_name",
        "product_name",
        "total_order",
        "renamed_sales",
    ]
    assert to_sorted_tuples(mart_with_renames(warehouse).select(columns)) == [
        (None, "Ada", None, 1, 1),
        (FIRST, "Ada", "Tea", 2, 1),
        (FIRST, "Uma", "Tea", 1, 1),
        (SECOND, "Ada", "Tea", 1, 0),
    ]
    assert to_sorted_tuples(warehouse.read(RENAMED_IDS)) == [
        ("customer", "C2", "Ida", "Ada", 1),
        ("customer", "C3", None, "Uma", 1),
        ("product", "P2", "Jam", None, 1),
    ]


def test_adoption_reports_duplicate_keys_and_nulls_and_rejects_invalid_tables(
    spark, warehouse, tmp_path
):
    orders = [WebOrder("A", price=None), *map(WebOrder, ["A", None, None, ""])]
    tables = {
        ONLINE_SALES: orders,
        OFFLINE_SALES: [StoreSale("T1", transaction_date=None)],
    }
    inputs = Inputs(spark, write_tables(tmp_path / "old", tables))
    locations = {spec: inputs.path(spec) for spec in tables}
    with pytest.raises(PublishRefused, match="store_id"):
        adopt_tables(warehouse, {ONLINE_SALES: locations[OFFLINE_SALES]})

    for strict, expected_counts in ((True, [0, 1]), (False, [5, 1])):
        assert to_sorted_tuples(adopt_tables(warehouse, locations, strict)) == [
            ("online_sales", None, "order_id", "null", 2),
            ("online_sales", "A", "order_id", "duplicate", 2),
            ("online_sales", "A", "price", "null", 1),
        ]
        assert [warehouse.read(spec).count() for spec in tables] == expected_counts
