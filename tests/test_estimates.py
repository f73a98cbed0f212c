"""Estimates and samples stay within their stated error of the exact values."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from tests.compare import records, run_sql, to_sorted_tuples
from tillmart.quality.queries import store_audit_sample
from tillmart.quality.sales import audit_sample
from tillmart.reports import estimates, queries
from tillmart.schemas import OFFLINE_SALES
from tillmart.sources.inputs import Inputs
from tillmart.sources.sql import PRODUCTS, SALES


@pytest.fixture(params=["large_tables", "odd_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_distinct_orders_and_customers_per_category(spark, folder):
    query = f"""WITH {SALES}, {PRODUCTS}
        SELECT date_trunc('month', order_date)::date, category, sum(sales.price),
            count(DISTINCT order_id), count(DISTINCT customer_id)
        FROM sales LEFT JOIN products USING (product_id) GROUP BY ALL"""
    exact = to_sorted_tuples(run_sql(folder, query))
    expected = [
        (*group, approx_count(orders), approx_count(buyers))
        for *group, orders, buyers in exact
    ]
    assert to_sorted_tuples(queries.approx_category_orders(spark, folder)) == expected


def test_stored_sketches_estimate_distinct_customers_for_any_period(
    spark, warehouse, folder
):
    buyers = defaultdict(list)
    query = f"WITH {SALES} SELECT transaction_type, order_date, customer_id FROM dated"
    for sale in records(run_sql(folder, query)):
        buyers[sale["transaction_type"], sale["order_date"]].append(sale["customer_id"])

    def expected_distinct(channel, end, days):
        daily_buyers = (
            buyers.get((channel, end - timedelta(offset)), []) for offset in range(days)
        )
        return approx_count(len(set().union(*daily_buyers)))

    assert to_sorted_tuples(
        queries.approx_rolling_customers(spark, folder, warehouse.root)
    ) == [
        (
            *key,
            len(buyers[key]),
            expected_distinct(*key, 7),
            expected_distinct(*key, 30),
        )
        for key in sorted(buyers)
    ]
    sketches_df = warehouse.read(estimates.DAILY_CUSTOMERS)
    year_end = date(2024, 12, 31)
    assert to_sorted_tuples(
        estimates.customers_between(sketches_df, date(2024, 1, 1), year_end)
    ) == [
        (channel, expected_distinct(channel, year_end, 366))
        for channel in ("OFFLINE", "ONLINE")
    ]


def test_spend_quantile_rank_error_is_within_half_a_percent(spark, folder):
    query = f"""WITH {SALES} SELECT month_start, list(spend ORDER BY spend)
        FROM (SELECT month_start, customer_id, sum(price) AS spend FROM dated GROUP BY ALL)
        GROUP BY ALL"""
    spends = dict(to_sorted_tuples(run_sql(folder, query)))
    quantiles = to_sorted_tuples(queries.approx_spend_quantiles(spark, folder))
    assert len(quantiles) == 5 * len(spends)
    for month, percentile, num_customers, spend in quantiles:
        assert num_customers == len(spends[month]) and spend in spends[month]
        assert (
            bisect_left(spends[month], spend) / num_customers
            <= percentile / 100 + 0.005
        )
        assert (
            bisect_right(spends[month], spend) / num_customers
            >= percentile / 100 - 0.005
        )


def test_audit_sample_has_expected_size_and_no_month_bias(spark, folder):
    query = """SELECT transaction_id, store_id, transaction_date, price,
        count(*) OVER (PARTITION BY store_id) FROM offline_sales"""
    sales = to_sorted_tuples(run_sql(folder, query))
    sample = to_sorted_tuples(store_audit_sample(spark, folder))
    assert len(set(sample) & set(sales)) == len(sample)
    assert Counter(sale[1] for sale in sample) == {
        sale[1]: min(50, sale[4]) for sale in sales
    }

    deviation_by_month = Counter(str(sale[2])[:7] for sale in sample)
    for _, _, day, _, store_sale_count in sales:
        deviation_by_month[str(day)[:7]] -= min(1, 50 / store_sale_count)
    assert max(map(abs, deviation_by_month.values())) <= 2.5 * math.sqrt(len(sample))


def test_audit_sample_depends_on_seed_not_row_order(spark, small_tables):
    sales = Inputs(spark, small_tables).read(OFFLINE_SALES)
    sample = to_sorted_tuples(audit_sample(sales))
    assert (
        to_sorted_tuples(
            audit_sample(sales.repartition(5).sortWithinPartitions("price"))
        )
        == sample
    )
    assert to_sorted_tuples(audit_sample(sales, seed=2)) != sample
