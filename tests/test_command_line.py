"""Test the CLI end to end, from synthetic source files to reports, as a scheduler would run it."""

import json
from decimal import Decimal

import pytest

from tests.builders import CSV_HEADER, ProductVersion, StoreSale, write_tables
from tests.compare import column, to_sorted_tuples
from tillmart.cli import main, discover_queries
from tillmart.plans.mart import MART_FINDINGS
from tillmart.reports import customers, queries
from tillmart.schemas import (
    FACT_SALES,
    MART_SALES_DAILY,
    OFFLINE_SALES,
    PRODUCT_HISTORY,
)
from tillmart.sources.online_feed import ONLINE_FIELDS

# The first two orders are one second apart and span a month boundary in the business time zone.
WEB_ORDERS = [
    ("W-71", "mira", "kettle", 1, 349.90, "2024-08-31 16:59:59 +0000"),
    ("W-72", "mira", "oolong", 3, 150.10, "2024-08-31 12:00:00 -0500"),
    ("W-73", "joss", "trowel", 2, 88.40, "2024-11-17 19:26:41 +0700"),
    ("W-74", "noor", "kettle", 6, 2099.40, "2024-11-30 06:03:12 +0800"),
]
STORE_LINES = [
    "harbour,T-301,joss,oolong,4,208.00,2024-03-14",
    "harbour,T-302,joss,kettle,1,339.00,2024-09-06",
    "hillside,T-303,joss,oolong,-1,-52.00,2024-09-21",
    "hillside,T-304,noor,trowel,1,45.25,2024-08-02",
    "hillside,T-305,noor,oolong,2,99.95,2024-11-09",
    "hillside,T-306,noor,oolong,1,51.05,2024-11-28",
]
UNDATED_SALE = StoreSale("T-17", "harbour", "joss", "trowel", 1, Decimal("41.75"), None)
CUSTOMER_LINES = [
    "customer_id,name,email,registration_date",
    "mira,Mira Oakes,mira@shop.test,2024-08-30 22:14:03",
    "joss,Joss Verity,joss@shop.test,2021-06-19 10:47:55",
    "noor,Noor Halden,noor@shop.test,2023-10-05 15:31:20",
]
CATEGORIES = {"kettle": "Kitchen", "oolong": "Tea", "trowel": "Garden"}

FULL_YEAR_ARGS = ["--start", "2024-01-01", "--end", "2025-01-01"]


@pytest.fixture
def run(warehouse, tmp_path):
    """Return a CLI runner for a warehouse seeded with the product catalogue and one undated sale."""

    def run_command(name, *args):
        return main([name, warehouse.root, *map(str, args)])

    catalog = [
        ProductVersion(key, key, category=category)
        for key, category in CATEGORIES.items()
    ]
    seed_tables = {PRODUCT_HISTORY: catalog, OFFLINE_SALES: [UNDATED_SALE]}
    assert (
        run_command(
            "setup", "--strict", "--adopt", write_tables(tmp_path / "old", seed_tables)
        )
        == 0
    )
    return run_command


@pytest.fixture
def drop(tmp_path):
    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()
    orders = [dict(zip(ONLINE_FIELDS, order)) for order in WEB_ORDERS]
    (landing_dir / "online_sales.json").write_text(json.dumps(orders, indent=4))
    (landing_dir / "offline_sales.csv").write_text(
        "\r\n".join([CSV_HEADER, *STORE_LINES])
    )
    (landing_dir / "customers.csv").write_text("\n".join(CUSTOMER_LINES))
    return landing_dir


def test_refresh_loads_source_files_for_standard_reports(spark, warehouse, run, drop):
    assert run("refresh", "--files", drop, "--strict", *FULL_YEAR_ARGS) == 1
    assert column(warehouse.read(MART_FINDINGS), "null_columns") == [["order_date"]]
    assert run("refresh", "--files", drop, *FULL_YEAR_ARGS) == 0
    assert warehouse.read(MART_SALES_DAILY).count() == 11

    output_path = warehouse.path("saved")
    assert (
        main(["query", "monthly_revenue", warehouse.root, "--save", output_path]) == 0
    )
    assert [
        (*row[:4], str(row[4]))
        for row in to_sorted_tuples(spark.read.parquet(output_path))
    ] == [
        (None, None, "OFFLINE", "harbour", "41.75"),
        (2024, 3, "OFFLINE", "harbour", "208.00"),
        (2024, 8, "OFFLINE", "hillside", "45.25"),
        (2024, 8, "ONLINE", "ONLINE STORE", "349.90"),
        (2024, 9, "OFFLINE", "harbour", "339.00"),
        (2024, 9, "OFFLINE", "hillside", "-52.00"),
        (2024, 9, "ONLINE", "ONLINE STORE", "150.10"),
        (2024, 11, "OFFLINE", "hillside", "151.00"),
        (2024, 11, "ONLINE", "ONLINE STORE", "2187.80"),
    ]
    # The undated sale's null month counts as one of the latest three, leaving November and September.
    top_categories = queries.top_categories_recent(spark, warehouse.root)
    assert top_categories.collect() == [
        ("Tea", 4, 1),
        ("Kitchen", 2, 2),
        ("Garden", 1, 3),
    ]
    assert to_sorted_tuples(
        queries.new_customer_spend_tiers(spark, warehouse.root)
    ) == [
        ("joss", Decimal("625.15"), "Medium"),
        ("mira", 500, "Low"),
        ("noor", Decimal("2295.65"), "High"),
    ]
    tiers_since_august = customers.new_customer_spend_tiers(
        warehouse.read(FACT_SALES), months=4
    )
    assert column(tiers_since_august, "customer_id") == ["mira", "noor"]


def test_individual_jobs_report_problems_via_exit_code(warehouse, run, drop, capsys):
    assert run("load-products") == 0
    assert run("load-sales", "offline", "--files", drop, *FULL_YEAR_ARGS) == 0
    assert run("load-fact", "--strict") == 1
    assert run("load-customers", "--files", drop) == 0
    assert [run("load-fact", "--strict"), run("load-mart"), run("audit")] == [0, 0, 0]

    late_lines = [
        CSV_HEADER,
        "harbour,T-307,mira,trowel,1,44.00,2024-12-24",
        "harbour,T-308,mira,oolong,one,53.50,2024-12-24",
    ]
    (drop / "offline_sales_late.csv").write_text("\n".join(late_lines))
    assert (
        run("load-sales", "offline", "--files", drop, "--run-at", "2024-12-25T01:00")
        == 1
    )
    assert run("show", "rejected_files") == 0
    assert "quantity|malformed|      one" in capsys.readouterr().out
    assert [run("load-records", "--files", drop), run("audit")] == [0, 1]
    assert run("backfill-fact", "2024-08-31", "2024-12-31") == 0
    assert [run("update-mart"), run("audit")] == [0, 0]

    (drop / "offline_sales_late.csv").write_text(
        "\n".join(late_lines).replace("one", "1")
    )
    assert run("correct-sales", "offline", "--files", drop) == 0
    for backfill in ("backfill-fact", "backfill-mart"):
        assert [run("audit"), run(backfill, "2024-12-24", "2024-12-24")] == [1, 0]
    assert [run("backfill", "2024-12-24", "2024-12-24", "--strict"), run("audit")] == [
        0,
        0,
    ]
    assert [run("catch-up", "--strict"), run("update-names")] == [1, 0]
    assert [run("compact", "fact_sales"), run("export"), run("deliver")] == [0, 0, 0]
    assert len(column(warehouse.read(OFFLINE_SALES), "transaction_id")) == 9


def test_streaming_query_writes_tables_to_output_warehouse(warehouse, odd_tables):
    assert (
        main(["query", "stream_fact_sales", odd_tables, "--output", warehouse.root])
        == 0
    )
    assert main(["release-parked", warehouse.root, odd_tables]) == 0
    before, after = (
        to_sorted_tuples(warehouse.read_by_name("parked_sales", version))
        for version in (1, 2)
    )
    assert before and before == after
    assert main(["compact", warehouse.root, "parked_sales"]) == 0
    with pytest.raises(SystemExit, match="writes no tables"):
        main(["query", "monthly_revenue", odd_tables, "--output", warehouse.root])


def test_list_command_describes_every_query(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()
