"""Tests for fact and mart publishing, backfills and refreshes, plus compaction and exports."""

import csv
from datetime import date
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest

from tests.builders import (
    CustomerVersion,
    ProductVersion,
    StoreSale,
    WebOrder,
    at,
    frame,
)
from tests.compare import assert_matches_sql, column, to_sorted_tuples
from tests.interference import stopped_at
from tillmart import schemas
from tillmart.operators.sales import FactSources, build_daily_mart
from tillmart.plans import refresh
from tillmart.plans.compaction import compact, summarize_monthly_files
from tillmart.plans.exports import CSV_EXPORT, export_channels
from tillmart.plans.fact import (
    FACT_FINDINGS,
    backfill_fact,
    publish_fact,
    revenue_by_version,
)
from tillmart.plans.mart import MART_FINDINGS, publish_mart, refresh_mart
from tillmart.plans.outcome import PublishRefused
from tillmart.plans.queries import QUARTER_LOAD, refresh_mart_end_to_end
from tillmart.plans.sql import REFRESH_MART_END_TO_END
from tillmart.quality.sales import control_totals
from tillmart.reports.revenue import monthly_revenue
from tillmart.schemas import FACT_SALES, MART_SALES_DAILY, OFFLINE_SALES

FIRST, SECOND, THIRD = (date(2024, 6, day) for day in (1, 2, 3))


def make_sources(*sales):
    """Build fact sources from the sales, with only customer C1 and product P1 in the histories."""
    return FactSources.of(
        frame(
            schemas.ONLINE_SALES, [sale for sale in sales if isinstance(sale, WebOrder)]
        ),
        frame(OFFLINE_SALES, [sale for sale in sales if isinstance(sale, StoreSale)]),
        frame(schemas.CUSTOMER_HISTORY, [CustomerVersion("r1")]),
        frame(schemas.PRODUCT_HISTORY, [ProductVersion("r1")]),
    )


def test_strict_fact_load_reports_findings_and_keeps_previous_version(warehouse):
    publish_fact(warehouse, make_sources(WebOrder("A")).fact(), strict=True)
    invalid_df = make_sources(
        WebOrder("A"), StoreSale("A"), StoreSale("B", "S1", "c1", "P1 ")
    ).fact()
    with pytest.raises(PublishRefused):
        publish_fact(warehouse, invalid_df, strict=True)
    assert to_sorted_tuples(
        warehouse.read(FACT_FINDINGS).select("order_id", "problem")
    ) == [
        ("A", "order_id_used_twice"),
        ("B", "no_customer_name"),
        ("B", "no_product_name"),
    ]
    assert publish_fact(warehouse, invalid_df).findings == 3
    assert to_sorted_tuples(revenue_by_version(warehouse.table(FACT_SALES))) == [
        (1, "ONLINE", "ONLINE STORE", 1, 10, False),
        (2, "OFFLINE", "S1", 2, 20, True),
        (2, "ONLINE", "ONLINE STORE", 1, 10, True),
    ]


def test_strict_mart_load_rejects_null_date_or_name(warehouse):
    fact = make_sources(WebOrder("A"), WebOrder("B", "unknown", order_date=None)).fact()
    with pytest.raises(PublishRefused):
        publish_mart(warehouse, fact, strict=True)
    assert warehouse.read(MART_FINDINGS).first().null_columns == [
        "order_date",
        "customer_name",
    ]
    assert warehouse.read(MART_SALES_DAILY).isEmpty()


def test_backfill_overwrites_only_dates_in_range(warehouse):
    unchanged_sales = [StoreSale("kept"), WebOrder("undated", order_date=None)]
    old = publish_fact(
        warehouse,
        make_sources(
            *unchanged_sales, StoreSale("void", transaction_date=THIRD)
        ).fact(),
    )
    updated_sources = make_sources(
        *unchanged_sales,
        WebOrder("too early", order_date=at("2024-06-01 23:59:59.999999")),
        WebOrder("added", order_date=at("2024-06-02")),
        WebOrder("too late", order_date=at("2024-06-04")),
    )
    with stopped_at(FACT_SALES):
        backfill_fact(warehouse, updated_sources, SECOND, THIRD)
    for _ in range(2):
        new = backfill_fact(warehouse, updated_sources, SECOND, THIRD).version
        flagged_df = new.read_marking_changes(old.version, "written").select(
            "order_id", "written"
        )
        assert to_sorted_tuples(flagged_df) == [
            ("added", True),
            ("kept", False),
            ("undated", False),
        ]
    with pytest.raises(ValueError, match="before its start"):
        backfill_fact(warehouse, updated_sources, THIRD, SECOND)


@pytest.mark.parametrize(
    "loaded",
    [at("2024-07-01"), at("2024-06-02"), None],
    ids=["later", "same time", "unstamped"],
)
def test_mart_refresh_rebuilds_only_dates_with_new_sales(warehouse, loaded):
    existing_sales = [StoreSale("A"), StoreSale("B", transaction_date=SECOND)]
    old = refresh_mart(warehouse, make_sources(*existing_sales)).version
    undated = WebOrder("D", order_date=None, created_at=loaded)
    updated_sources = make_sources(
        *existing_sales, StoreSale("C", created_at=loaded), undated
    )
    with stopped_at(MART_SALES_DAILY):
        refresh_mart(warehouse, updated_sources)
    new = refresh_mart(warehouse, updated_sources).version
    assert to_sorted_tuples(new.read()) == to_sorted_tuples(
        build_daily_mart(updated_sources.fact())
    )
    written_df = new.read_marking_changes(old, "written").filter("written")
    assert column(written_df, "order_date") == [None, FIRST]
    assert refresh_mart(warehouse, updated_sources).version.number == new.number


def test_control_totals_flag_mismatches_by_layer_and_date():
    undated = WebOrder("A", order_date=None)
    late = StoreSale("C", transaction_date=SECOND)
    sources = make_sources(undated, StoreSale("B"), late)
    fact = make_sources(undated, StoreSale("B", price=Decimal("10.01")), late).fact()
    misdated = late._replace(transaction_date=THIRD)
    mart = build_daily_mart(make_sources(undated, StoreSale("B"), misdated).fact())
    assert to_sorted_tuples(control_totals(sources.sales(), fact, mart)) == [
        (None, "ONLINE", 1, 1, 10, True, True),
        (FIRST, "OFFLINE", 1, 1, 10, False, True),
        (SECOND, "OFFLINE", 1, 1, 10, True, False),
        (THIRD, "OFFLINE", 0, 0, 0, True, False),
    ]


def test_full_refresh_resumes_from_first_unfinished_job(spark, warehouse, odd_tables):
    log = refresh.RunLog.of(warehouse, QUARTER_LOAD)
    with stopped_at(FACT_SALES):
        refresh_mart_end_to_end(spark, odd_tables, warehouse.root)
    assert [entry["status"] for entry in log.entries()] == ["finished"] * 5 + ["failed"]

    for _ in range(2):
        mart = refresh_mart_end_to_end(spark, odd_tables, warehouse.root)
        assert_matches_sql(mart, odd_tables, REFRESH_MART_END_TO_END)
    assert len(log.entries()) == 11
    entries_by_job = {entry["job"]: entry for entry in log.entries()}
    assert entries_by_job["mart_sales_daily"]["row_count"] == mart.count()
    assert entries_by_job["online_sales"]["findings"] > 0
    assert warehouse.table(FACT_SALES).version_numbers() == [1]
    report = monthly_revenue(warehouse.read(FACT_SALES))
    assert to_sorted_tuples(
        warehouse.read(refresh.MONTHLY_REVENUE)
    ) == to_sorted_tuples(report)


def test_compaction_preserves_rows_and_respects_target_file_size(warehouse, odd_rows):
    table = warehouse.table(OFFLINE_SALES)
    for start in range(3):
        table.version().append(frame(OFFLINE_SALES, odd_rows[OFFLINE_SALES][start::3]))
    before = to_sorted_tuples(table.read())
    with stopped_at(OFFLINE_SALES):
        compact(table)
    assert to_sorted_tuples(table.read()) == before
    assert to_sorted_tuples(compact(table).read()) == before
    assert set(column(summarize_monthly_files(table), "file_count")) == {1}
    assert to_sorted_tuples(compact(table, target_file_bytes=2_000).read()) == before
    assert max(column(summarize_monthly_files(table), "file_count")) > 1


def test_unpartitioned_table_compacts_to_one_file(warehouse):
    table = warehouse.table(schemas.CUSTOMERS)
    for customer in ("C1", "C2"):
        table.version().append(
            frame(schemas.CUSTOMER_HISTORY, [CustomerVersion("r", customer)])
        )
    compacted = compact(table).read()
    assert (column(compacted, "customer_id"), len(compacted.inputFiles())) == (
        ["C1", "C2"],
        1,
    )


def test_csv_export_round_trips_special_characters_with_standard_reader(warehouse):
    ids = sorted(map("".join, product('a", \\\r\n\0\ufeff\U0001f600', repeat=3)))
    warehouse.write(OFFLINE_SALES, frame(OFFLINE_SALES, map(StoreSale, ids)))
    assert column(export_channels(warehouse), "order_id") == ids
    exported_ids = []
    for path in Path(warehouse.path(CSV_EXPORT.name)).rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            exported_ids += [
                sale["transaction_id"] for sale in csv.DictReader(csv_file)
            ]
    assert sorted(exported_ids) == ids


def test_export_overwrites_previous_export(warehouse):
    for transaction_id in ("A", "B"):
        warehouse.write(
            OFFLINE_SALES, frame(OFFLINE_SALES, [StoreSale(transaction_id)])
        )
        export_channels(warehouse)
    assert column(warehouse.read(CSV_EXPORT), "transaction_id") == ["B"]


def test_full_refresh_counts_rows_without_extra_spark_jobs(spark, small_tables):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "refresh")
    try:
        refresh_mart_end_to_end(spark, small_tables)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("refresh")) <= 105
