"""Tests for file-level loads, record-level loads and corrections, using synthetic bad records."""

from datetime import date, datetime

import pytest

from tests.builders import (
    CSV_HEADER,
    CsvLine,
    JsonFile,
    StoreSale,
    WebOrder,
    at,
    csv_line,
    make_csv_line,
    frame,
    json_file,
    make_json_order,
    write_tables,
)
from tests.compare import column, run_sql, to_sorted_tuples
from tests.interference import stopped_at
from tillmart.functions.clock import LoadWindow
from tillmart.plans import sales_loads
from tillmart.plans.queries import concurrent_load_commits
from tillmart.plans.sales_loads import (
    FILE_COUNTS,
    QUARANTINE,
    RECORD_LEDGER,
    REJECTED_FILES,
)
from tillmart.plans.sql import LOAD_ONLINE_SALES
from tillmart.schemas import OFFLINE_LINES, OFFLINE_SALES, ONLINE_FILES, ONLINE_SALES
from tillmart.sources.feeds import OFFLINE_FEED, ONLINE_FEED

RUN_AT = datetime(2025, 2, 4, 1)


def test_json_file_load_is_atomic_and_idempotent(warehouse):
    warehouse.write(ONLINE_SALES, frame(ONLINE_SALES, [WebOrder("stored", quantity=5)]))
    out_of_window_order = make_json_order(
        "old", price="bad", order_date="2025-02-03 00:59:59 +0700"
    )
    files = [
        json_file(1, make_json_order("held back"), make_json_order("A", price="10")),
        json_file(
            2,
            make_json_order("A", quantity=2),
            make_json_order("A"),
            make_json_order("stored"),
            out_of_window_order,
        ),
        json_file(
            3,
            make_json_order("A"),
            make_json_order("B"),
            make_json_order(7, order_date=None),
        ),
        json_file(
            4, make_json_order("C"), make_json_order("D", order_date="yesterday")
        ),
        JsonFile(5, body=None),
    ]
    load_args = (warehouse, ONLINE_FEED, frame(ONLINE_FILES, files), LoadWindow(RUN_AT))
    with stopped_at(ONLINE_SALES):
        sales_loads.load_sales(*load_args)
    assert column(warehouse.read(ONLINE_SALES), "order_id") == ["stored"]

    first_run = sales_loads.load_sales(*load_args)
    second_run = sales_loads.load_sales(*load_args)
    assert (second_run.version.number, second_run.findings) == (
        first_run.version.number,
        3,
    )
    assert to_sorted_tuples(
        second_run.read().select("order_id", "quantity", "created_at")
    ) == [
        ("A", 2, at("2025-02-04 01:00")),
        ("B", 1, at("2025-02-04 01:00")),
        ("stored", 5, at("2024-06-02")),
    ]
    rejected_df = warehouse.read(REJECTED_FILES).select(
        "file_id", "record_no", "field", "bad_value"
    )
    assert to_sorted_tuples(rejected_df) == [
        (1, 2, "price", '"10"'),
        (4, 2, "order_date", '"yesterday"'),
        (5, None, None, None),
    ]


def test_default_offline_load_window_is_yesterday_and_today(warehouse):
    lines = [
        csv_line(day, 1, f"T{day}", transaction_date=f"2025-02-0{day}")
        for day in range(2, 6)
    ]
    lines += [csv_line(6, 2, "held back"), CsvLine(7, 2, line_text="too,short")]
    result = sales_loads.load_sales(
        warehouse, OFFLINE_FEED, frame(OFFLINE_LINES, lines * 2), LoadWindow(RUN_AT)
    )
    assert column(result.read(), "transaction_id") == ["T3", "T4"]
    assert to_sorted_tuples(
        warehouse.read(REJECTED_FILES).select("record_no", "rule")
    ) == [(7, "unreadable")]


def test_file_with_duplicate_header_column_is_rejected_with_reason(warehouse):
    line = CsvLine(
        1, header_text=f"{CSV_HEADER},price", line_text=f"{make_csv_line('T1')},20"
    )
    result = sales_loads.load_sales(
        warehouse, OFFLINE_FEED, frame(OFFLINE_LINES, [line]), LoadWindow(RUN_AT)
    )
    assert (result.findings, result.read().count()) == (1, 0)
    rejected_df = warehouse.read(REJECTED_FILES).select("record_no", "field", "rule")
    assert to_sorted_tuples(rejected_df) == [(1, "price", "duplicate")]


def test_concurrent_backfill_and_daily_load_do_not_lose_or_duplicate_rows(
    spark, medium_tables
):
    orders_df = concurrent_load_commits(spark, medium_tables)
    backfilled_ids = run_sql(medium_tables, LOAD_ONLINE_SALES)["order_id"].to_pylist()
    assert set(column(orders_df, "row_count")) == {1}
    assert set(column(orders_df, "order_id")) >= set(backfilled_ids)


def test_concurrent_loads_each_insert_orders_unique_to_their_window(spark, tmp_path):
    times = {"backfill": "20 09", "both": "24 18", "daily": "25 09", "neither": "26 09"}
    orders = [
        make_json_order(order_id, order_date=f"2025-03-{times[order_id]}:00:00 +0700")
        for order_id in times
    ]
    files = [json_file(1, *orders, make_json_order("stored"))]
    data_dir = write_tables(
        tmp_path, {ONLINE_SALES: [WebOrder("stored")], ONLINE_FILES: files}
    )
    assert to_sorted_tuples(concurrent_load_commits(spark, data_dir)) == [
        ("backfill", 1, True),
        ("both", 1, True),
        ("daily", 1, True),
        ("stored", 1, False),
    ]


@pytest.mark.parametrize(
    "stop", [RECORD_LEDGER, OFFLINE_SALES], ids=lambda spec: spec.name
)
def test_quarantine_load_tracks_each_record_exactly_once_after_interruption(
    warehouse, stop
):
    warehouse.write(OFFLINE_SALES, frame(OFFLINE_SALES, [StoreSale("stored")]))
    invalid_line = csv_line(1, 9, "A", price="NaN")
    lines = [
        invalid_line,
        csv_line(2, 9, "A"),
        csv_line(3, 9, "A"),
        csv_line(4, 9, "stored"),
    ]
    files = [json_file(1, make_json_order("A")), JsonFile(2, body="<html>")]
    raw_by_feed = {
        ONLINE_FEED: frame(ONLINE_FILES, files),
        OFFLINE_FEED: frame(OFFLINE_LINES, lines * 2),
    }
    with stopped_at(stop):
        sales_loads.load_with_quarantine(warehouse, raw_by_feed, RUN_AT)
    assert to_sorted_tuples(
        sales_loads.load_with_quarantine(warehouse, raw_by_feed, RUN_AT)
    ) == [
        ("offline", 9, 1, None, "quarantined"),
        ("offline", 9, 2, "A", "loaded"),
        ("offline", 9, 3, "A", "repeat"),
        ("offline", 9, 4, "stored", "stored"),
        ("online", 1, 1, "A", "loaded"),
        ("online", 2, 0, None, "quarantined"),
    ]
    assert column(warehouse.read(ONLINE_SALES), "order_id") == ["A"]
    assert column(warehouse.read(OFFLINE_SALES), "transaction_id") == ["A", "stored"]
    assert to_sorted_tuples(
        warehouse.read(QUARANTINE).select("raw_text", "violations.rule")
    ) == [
        ("<html>", ["unreadable"]),
        (invalid_line.line_text, ["malformed"]),
    ]
    assert column(warehouse.read(FILE_COUNTS), "record_count") == [1] * 6


def test_corrections_upsert_across_partitions_and_rewrite_only_affected_months(
    warehouse,
):
    existing_sales = [
        StoreSale("moved"),
        StoreSale("undated", transaction_date=None),
        StoreSale("elsewhere", transaction_date=date(2024, 1, 1)),
    ]
    table = warehouse.table(OFFLINE_SALES)
    base_version = table.version().replace(frame(OFFLINE_SALES, existing_sales))
    corrections = enumerate(["moved", "undated", "new", "moved"], 1)
    lines_df = frame(
        OFFLINE_LINES,
        [csv_line(n, 1, sale_id, quantity=n) for n, sale_id in corrections],
    )
    merged_df = sales_loads.merge_corrections(warehouse, OFFLINE_FEED, lines_df, RUN_AT)
    assert to_sorted_tuples(
        merged_df.select("transaction_id", "quantity", "created_at", "action")
    ) == [
        ("elsewhere", 1, at("2024-06-02"), "kept"),
        ("moved", 4, at("2024-06-02"), "updated"),
        ("new", 3, at("2025-02-04 01:00"), "inserted"),
        ("undated", 2, at("2024-06-02"), "updated"),
    ]
    unchanged_df = (
        table.version()
        .read_marking_changes(base_version, "written")
        .filter("not written")
    )
    assert column(unchanged_df, "transaction_id") == ["elsewhere"]
    rerun_df = sales_loads.merge_corrections(warehouse, OFFLINE_FEED, lines_df, RUN_AT)
    assert column(rerun_df, "action") == ["kept"] * 4


def test_single_correction_to_adopted_table_writes_one_month_partition(
    warehouse, tmp_path
):
    sales = [
        StoreSale(f"T{n}", transaction_date=date(2024, 1 + n % 6, 9)) for n in range(12)
    ]
    sales.append(StoreSale("undated", transaction_date=None))
    data_dir = write_tables(tmp_path / "old", {OFFLINE_SALES: sales})
    table = warehouse.table(OFFLINE_SALES).create(
        adopt=f"{data_dir}/offline_sales.parquet"
    )
    lines_df = frame(
        OFFLINE_LINES, [csv_line(1, 1, "T2", quantity=7, transaction_date="2024-03-09")]
    )
    sales_loads.merge_corrections(warehouse, OFFLINE_FEED, lines_df, RUN_AT)
    assert column(table.scan(table.version().folders), "transaction_id") == ["T2", "T8"]
    sales[2] = sales[2]._replace(quantity=7)
    assert to_sorted_tuples(warehouse.read_by_name("offline_sales")) == sorted(sales)
