"""Boundary tests for reports and quality checks, using synthetic rows and hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

from tests.builders import (
    CustomerVersion,
    JsonFile,
    ProductVersion,
    StoreSale,
    at,
    frame,
    json_file,
    make_json_order,
)
from tests.compare import to_sorted_tuples
from tillmart.functions.clock import LoadWindow
from tillmart.operators.sales import union_channels
from tillmart.quality.feeds import preview_load
from tillmart.quality.keys import find_misspelled_keys
from tillmart.reports.customers import new_customer_spend_tiers
from tillmart.reports.products import top_categories
from tillmart.reports.revenue import monthly_revenue
from tillmart.schemas import (
    CUSTOMER_HISTORY,
    OFFLINE_SALES,
    ONLINE_FILES,
    ONLINE_SALES,
    PRODUCT_HISTORY,
)
from tillmart.sources.feeds import ONLINE_FEED


def make_store_sales_df(sales):
    return union_channels(frame(ONLINE_SALES, []), frame(OFFLINE_SALES, sales))


def test_monthly_revenue_is_sorted_chronologically_with_nulls_last():
    months = [(2024, 10), (2023, 12), (2025, 1), (2024, 2), (2023, 3)]
    days = [None, *(date(*month, 15) for month in months)]
    report = monthly_revenue(
        make_store_sales_df([StoreSale("T", transaction_date=day) for day in days])
    )
    assert [row[:2] for row in report.collect()] == [*sorted(months), (None, None)]


def test_spend_tier_upper_bounds_are_inclusive():
    amounts = ["-5.00", "500.00", "500.01", "2000.00", "2000.01"]
    sales = [
        StoreSale(amount, customer_id=f"C{n}", price=Decimal(amount))
        for n, amount in enumerate(amounts)
    ]
    sales += [
        StoreSale("T", "S1", "old", transaction_date=date(2024, n, 1)) for n in (5, 6)
    ]
    tiers = new_customer_spend_tiers(make_store_sales_df(sales), months=1)
    assert [row[2] for row in to_sorted_tuples(tiers)] == [
        "Low",
        "Low",
        "Medium",
        "Medium",
        "High",
    ]


def test_top_categories_skip_months_without_sales_and_break_ties_by_name():
    products_by_month = {1: "aaaaaa", 3: "fe", 7: "dcb", 12: "fa?"}
    sales = [
        StoreSale(
            f"T{month}-{n}", product_id=product, transaction_date=date(2024, month, 1)
        )
        for month, products in products_by_month.items()
        for n, product in enumerate(products)
    ]
    catalog = frame(
        PRODUCT_HISTORY, [ProductVersion(key, key, category=key) for key in "abcdef"]
    )
    expected = [("f", 2, 1), ("a", 1, 2), ("b", 1, 3), ("c", 1, 4), ("d", 1, 5)]
    assert top_categories(make_store_sales_df(sales), catalog).collect() == expected


def test_orphan_key_matches_only_unambiguous_current_key():
    versions = [CustomerVersion(key, key) for key in ("C1", "Ab", "aB", "É1")]
    versions.append(CustomerVersion("closed", "C2", valid_to=at("2024-01-01")))
    foreign_keys = ["C1", "c1 ", "c1 ", " C1", "AB", "c2", "é1", "C 1"]
    sales = make_store_sales_df(
        [StoreSale("T", customer_id=key) for key in foreign_keys]
    )
    assert to_sorted_tuples(
        find_misspelled_keys(sales, frame(CUSTOMER_HISTORY, versions), "customer")
    ) == [
        ("customer", " C1", "C1", 1, 10),
        ("customer", "c1 ", "C1", 2, 20),
    ]


def test_preview_load_window_bounds_are_inclusive():
    def make_order(day_and_time, price):
        return make_json_order(
            day_and_time, order_date=f"2025-02-{day_and_time} +0700", price=price
        )

    boundary_cases = {
        "03 00:59:59": 1,
        "03 01:00:00": 2,
        "04 01:00:00": 4,
        "04 01:00:01": 8,
    }
    files = [
        json_file(1, *(make_order(*case) for case in boundary_cases.items())),
        json_file(2, make_order("01 12:00:00", "bad")),
        json_file(3, make_order("03 12:00:00", "bad"), make_order("03 13:00:00", 16)),
        JsonFile(4, body="["),
        JsonFile(5, body="[]"),
    ]
    window = LoadWindow(datetime(2025, 2, 4, 1))
    assert to_sorted_tuples(
        preview_load(ONLINE_FEED, frame(ONLINE_FILES, files), window)
    ) == [
        ("online", 1, "accepted", 0, 2, 2, 6, 9),
        ("online", 2, "out_of_window", 0, 0, 1, 0, 0),
        ("online", 3, "rejected", 1, 2, 0, 16, 0),
        ("online", 4, "rejected", 1, 0, 0, 0, 0),
    ]
