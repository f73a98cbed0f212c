"""Large jobs minimize shuffle count, shuffled columns and partition size with the same results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import StoreSale, frame
from tests.compare import assert_matches_sql, column, to_sorted_tuples
from tests.written_plans import (
    fewest_pieces,
    get_plan_text,
    count_shuffles_with_columns,
    written_plans,
)
from tillmart.models.queries import score_suspicious_sales
from tillmart.operators import gathering, joins
from tillmart.operators.sales import build_daily_mart
from tillmart.plans import queries, rebuilds, sql
from tillmart.plans.adoption import adopt_tables
from tillmart.plans.fact import backfill_fact
from tillmart.plans.mart import refresh_mart
from tillmart.quality.keys import find_duplicate_keys
from tillmart.quality.queries import check_mart_key
from tillmart.quality.sales import control_totals
from tillmart.reports.queries import fact_sales_as_of
from tillmart.reports.sql import FACT_SALES_AS_OF
from tillmart.schemas import FACT_SALES, MART_SALES_DAILY, OFFLINE_SALES, ONLINE_SALES
from tillmart.session import fallback_settings
from tillmart.sources.inputs import Inputs
from tillmart.streaming.queries import stream_mart_daily


@pytest.fixture
def sources(spark, odd_tables):
    return Inputs(spark, odd_tables).fact_sources()


@pytest.fixture
def large_fact(monkeypatch):
    monkeypatch.setattr("tillmart.plans.mart._SMALL_FACT_BYTES", 0)


@pytest.fixture
def many_sales(spark, sources, monkeypatch):
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        gathering, "ROWS_PER_TASK", max(1, sources.sales().count() // num_tasks)
    )


@pytest.mark.parametrize(
    ("limit", "sent"), [(0, []), (110, ["hot", "unknown"]), (300, None)]
)
def test_large_dimension_broadcasts_only_hot_keys(monkeypatch, limit, sent):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    keys = ["hot"] * 5 + ["unknown"] * 3 + ["rare", "nameless", None]
    df = frame("one string, other string", list(zip(keys, reversed(keys))))
    dim_rows = [
        ("hot", "H"),
        ("rare", "R"),
        ("nameless", None),
        *((key, key) for key in "abcdef"),
    ]
    dims = {
        key: frame(f"{key} string, {key}_name string", dim_rows) for key in df.columns
    }
    expected = df.join(dims["one"], "one", "left").join(dims["other"], "other", "left")
    assert to_sorted_tuples(joins.with_dimensions(df, dims, "one")) == to_sorted_tuples(
        expected
    )
    broadcast, _ = joins._split_dimensions_by_usage(df, {"one": dims["one"]})
    used_keys = column(df.select("one").distinct(), "one")
    assert column(broadcast["one"], "one") == (used_keys if sent is None else sent)


def test_split_by_keys_preserves_rows_and_is_null_safe():
    df = frame(
        "one string, other int", [("a", 1), ("a", 1), (None, 2), ("b", 3), ("c", 4)]
    )
    key_dfs = frame("one string", [("a",), (None,)]), frame("other bigint", [(3,)])
    matched_df, unmatched_df = joins.split_by_keys(df, *key_dfs)
    assert (column(matched_df, "other"), column(unmatched_df, "other")) == (
        [1, 1, 2, 3],
        [4],
    )


def test_rebuild_does_not_shuffle_names_for_fact_or_audit(
    warehouse, sources, large_fact
):
    with written_plans() as plans:
        mart = rebuilds.catch_up(warehouse, sources).read()
    (fact_plan,), (audit_plan,) = plans("fact_sales"), plans("rebuild_findings")
    assert not any(
        count_shuffles_with_columns(plan, "order_id", "customer_name")
        for plan in (fact_plan, audit_plan)
    )
    assert to_sorted_tuples(mart) == to_sorted_tuples(build_daily_mart(sources.fact()))


def test_micro_batch_aggregation_uses_enough_partitions(spark, odd_tables):
    with written_plans() as plans:
        stream_mart_daily(spark, odd_tables)
    assert min(map(fewest_pieces, plans())) >= 64


def test_erasure_passes_through_active_customer_sales(
    spark, warehouse, small_tables, large_fact
):
    with written_plans() as plans:
        queries.erase_inactive_customers(spark, small_tables, warehouse.root)
    _, rewrite_plan = plans("fact_sales")
    assert "Union" in rewrite_plan and fewest_pieces(rewrite_plan) >= 64
    mart = build_daily_mart(warehouse.read(FACT_SALES))
    assert to_sorted_tuples(warehouse.read(MART_SALES_DAILY)) == to_sorted_tuples(mart)


def test_as_of_join_uses_shuffled_hash_join_for_large_histories(
    spark, odd_tables, monkeypatch
):
    monkeypatch.setattr("tillmart.operators.as_of._SMALL_HISTORY", 0)
    fact = fact_sales_as_of(spark, odd_tables)
    assert get_plan_text(fact).count(") ShuffledHashJoin") == 2
    assert_matches_sql(fact, odd_tables, FACT_SALES_AS_OF)


def test_mart_refresh_shuffles_sales_once(warehouse, sources):
    with written_plans() as plans:
        refresh_mart(warehouse, sources)
    assert [
        count_shuffles_with_columns(plan, "store_id")
        for plan in plans("mart_sales_daily")
    ] == [1]


def test_full_refresh_joins_names_after_repartitioning_fact(
    spark, odd_tables, large_fact
):
    with written_plans() as plans:
        mart = queries.refresh_mart_end_to_end(spark, odd_tables)
    assert [
        count_shuffles_with_columns(plan, "order_id", "product_name")
        for plan in plans("fact_sales")
    ] == [0]
    assert_matches_sql(mart, odd_tables, sql.REFRESH_MART_END_TO_END)


def test_mart_key_check_uses_enough_partitions(spark, odd_tables):
    with written_plans() as plans:
        check_mart_key(spark, odd_tables)
    assert min(map(fewest_pieces, plans())) >= 64


def test_mart_with_large_dimensions_uses_enough_partitions(
    spark, odd_tables, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 200)
    with written_plans() as plans:
        mart = queries.load_mart_sales_daily(spark, odd_tables)
    assert min(map(fewest_pieces, plans("mart_sales_daily"))) >= 64
    assert_matches_sql(mart, odd_tables, sql.LOAD_MART_SALES_DAILY)


def test_fact_load_shuffles_sales_once_without_names(spark, odd_tables):
    with written_plans() as plans:
        queries.load_fact_sales(spark, odd_tables)
    (plan,) = plans("fact_sales")
    assert count_shuffles_with_columns(plan, "order_id") == 1
    assert not count_shuffles_with_columns(plan, "order_id", "customer_name")


def test_backfill_shuffles_sales_and_order_ids_once_each(warehouse, sources):
    with written_plans() as plans:
        backfill_fact(warehouse, sources, date(2024, 1, 1), date(2024, 12, 31))
    (fact_plan,), (audit_plan,) = plans("fact_sales"), plans("fact_sales_findings")
    assert (
        count_shuffles_with_columns(fact_plan, "order_id"),
        count_shuffles_with_columns(audit_plan, "order_id"),
    ) == (1, 1)
    assert not count_shuffles_with_columns(fact_plan, "order_id", "customer_name")


def test_control_totals_use_enough_partitions(sources):
    fact = sources.fact()
    with written_plans() as plans:
        totals = control_totals(sources.sales(), fact, build_daily_mart(fact))
    assert min(map(fewest_pieces, plans())) >= 64
    assert set(column(totals, "mart_agrees")) == {True}


def test_ranking_scored_sales_avoids_sort_merge_join(spark, odd_tables, sources):
    scored = score_suspicious_sales(spark, odd_tables)
    assert "SortMergeJoin" not in get_plan_text(scored)
    assert column(scored, "order_id") == column(sources.sales(), "order_id")


def test_adopted_table_key_check_uses_enough_partitions(spark, warehouse, odd_tables):
    with written_plans() as plans:
        adopt_tables(
            warehouse, {ONLINE_SALES: Inputs(spark, odd_tables).path(ONLINE_SALES)}
        )
    assert min(map(fewest_pieces, plans("adoption_findings"))) >= 64


def test_range_partitioner_preserves_rows_and_splits_skewed_date(spark, monkeypatch):
    for name, size in {
        "ROWS_PER_TASK": 500,
        "_ROWS_PER_PACK": 64,
        "_BUFFER_BYTES": 1,
    }.items():
        monkeypatch.setattr(gathering, name, size)
    df = spark.range(1000 * spark.sparkContext.defaultParallelism).selectExpr(
        "IF(id % 2 = 0, NULL, date_from_unix_date(int(id % 7 - 2) * 1000000)) AS day",
        "string(id DIV 4) AS item",
        "elt(int(id % 3) + 1, '', NULL, 'é') AS note",
        "CAST(id % 2 * -9999999999999999.99 AS decimal(18,2)) AS price",
    )
    partitioned_df = (
        gathering.RangePartitioner.of(df, "day", ["item"]).gather(df).checkpoint()
    )
    string_cols = [F.col(name).cast("string") for name in df.columns]
    assert to_sorted_tuples(partitioned_df.select(string_cols)) == to_sorted_tuples(
        df.select(string_cols)
    )
    assert (
        max(column(partitioned_df.groupBy(F.spark_partition_id()).count(), "count"))
        < 700
    )


@pytest.mark.parametrize("limit", [joins.BROADCAST_LIMIT_BYTES, 200])
def test_large_mart_refresh_shuffles_sales_in_packed_batches(
    warehouse, sources, many_sales, monkeypatch, limit
):
    expected = to_sorted_tuples(build_daily_mart(sources.fact()))
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    with written_plans() as plans:
        mart = refresh_mart(warehouse, sources).read()
    (plan,) = plans("mart_sales_daily")
    assert (
        count_shuffles_with_columns(plan, "pack"),
        count_shuffles_with_columns(plan, "store_id", "product_name"),
    ) == (1, 0)
    assert to_sorted_tuples(mart) == expected


@pytest.mark.parametrize("limit", [0, 200])
def test_non_broadcast_dimensions_join_without_reshuffling_sales(
    warehouse, sources, many_sales, monkeypatch, limit
):
    expected_mart = to_sorted_tuples(build_daily_mart(sources.fact()))
    expected_fact = to_sorted_tuples(sources.fact())
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    # Spark would otherwise auto-broadcast tables this small.
    with fallback_settings(
        warehouse.spark, {"spark.sql.autoBroadcastJoinThreshold": "0"}
    ):
        with written_plans() as plans:
            mart = refresh_mart(warehouse, sources).read()
        fact = sources.fact(gathered=True)
        for plan in (*plans("mart_sales_daily"), get_plan_text(fact)):
            assert not count_shuffles_with_columns(
                plan, "price"
            ) and not count_shuffles_with_columns(plan, "store_id")
        assert (to_sorted_tuples(mart), to_sorted_tuples(fact)) == (
            expected_mart,
            expected_fact,
        )


@pytest.mark.parametrize(("fan_out", "hops"), [(27, 1), (6, 2), (4, 3)])
def test_range_partitioner_adds_shuffles_when_tasks_exceed_fan_out(
    spark, monkeypatch, fan_out, hops
):
    monkeypatch.setattr(gathering, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(gathering, "_FAN_OUT", fan_out)
    df = spark.range(0, 2700, 1, 4).selectExpr(
        "0 AS day",
        "id AS item",
        "elt(int(id % 3) + 1, '', NULL, 'é') AS note",
        "id * 0.5 AS price",
    )
    ranges_df = frame("_value int, _size bigint, _start bigint", [(0, 2700, 0)])
    partitioned_df = gathering.RangePartitioner("day", ["item"], ranges_df, 27).gather(
        df
    )
    assert count_shuffles_with_columns(get_plan_text(partitioned_df), "pack") == hops
    offset_df = partitioned_df.withColumn(
        "off", F.spark_partition_id() - partitioned_df[gathering.TASK]
    )
    assert to_sorted_tuples(offset_df.drop(gathering.TASK)) == to_sorted_tuples(
        df.withColumn("off", F.lit(0))
    )


def test_large_backfill_shuffles_sales_in_packed_batches(
    warehouse, sources, monkeypatch
):
    start, end = date(2024, 1, 1), date(2024, 12, 31)
    expected = to_sorted_tuples(
        sources.fact().filter(F.col("order_date").between(start, end))
    )
    num_tasks = 2 * warehouse.spark.sparkContext.defaultParallelism
    monkeypatch.setattr(gathering, "ROWS_PER_TASK", max(1, len(expected) // num_tasks))
    with written_plans() as plans:
        fact = backfill_fact(warehouse, sources, start, end).read()
    (plan,) = plans("fact_sales")
    assert (
        count_shuffles_with_columns(plan, "pack"),
        count_shuffles_with_columns(plan, "order_id"),
    ) == (1, 0)
    assert to_sorted_tuples(fact) == expected


def test_finds_duplicate_keys_without_map_side_hash_aggregation(spark):
    df = spark.range(0, 60_000, 1, 2).selectExpr(
        """CASE WHEN id IN (1, 59999) THEN 'far apart' WHEN id IN (2, 20000) THEN NULL
        WHEN id = 4 THEN '' WHEN id % 3 = 0 THEN 'hot' ELSE string(id) END AS key"""
    )
    duplicates_df = find_duplicate_keys(df, F.col("key"))
    before_shuffle, _ = get_plan_text(duplicates_df).split(") Exchange")
    assert ") HashAggregate" not in before_shuffle
    actual = duplicates_df.orderBy("key_value").collect()
    assert actual == [(None, 2), ("far apart", 2), ("hot", 20_000)]
