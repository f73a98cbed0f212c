"""Streams process each row exactly once, regardless of batch boundaries and restarts."""

import os
from datetime import date, timedelta
from unittest.mock import patch

import pytest

from tests import by_hand
from tests.builders import (
    CustomerVersion,
    Edit,
    ProductVersion,
    StoreSale,
    WebOrder,
    at,
    frame,
    json_file,
    make_json_order,
    write_tables,
)
from tests.compare import assert_matches_sql, column, to_sorted_tuples
from tests.interference import stopped_at
from tillmart import schemas
from tillmart.plans.compaction import compact
from tillmart.plans.sales_loads import QUARANTINE
from tillmart.schemas import CUSTOMER_HISTORY, FACT_SALES, ONLINE_SALES, PRODUCT_HISTORY
from tillmart.sources.inputs import Inputs
from tillmart.storage.table import Table
from tillmart.storage.warehouse import Warehouse
from tillmart.streaming import (
    dimensions,
    ingest,
    marts,
    queries,
    returns,
    spend_tiers,
    sql,
    web_activity,
)
from tillmart.streaming.runner import MicroBatch, StreamJob
from tillmart.streaming.tables import STREAM_TABLES

SALES_TABLES = [ONLINE_SALES, schemas.OFFLINE_SALES]

# For each job: its streaming sources, its result table, and any side output tables.
JOBS = {
    "stream_online_ingest": (
        [schemas.ONLINE_FILES],
        ingest.INGESTED_ORDERS,
        ingest.QUARANTINED_FILES,
    ),
    "stream_offline_ingest": (
        [schemas.OFFLINE_LINES],
        ingest.INGESTED_STORE_SALES,
        QUARANTINE,
    ),
    "stream_product_catalog": (
        [schemas.PRODUCT_CHANGES],
        dimensions.LIVE_CATALOG,
        dimensions.INCOMPLETE_EDITS,
    ),
    "stream_fact_sales": (SALES_TABLES, FACT_SALES, marts.PARKED_SALES),
    "stream_mart_daily": (SALES_TABLES, schemas.MART_SALES_DAILY),
    "stream_daily_close": (
        SALES_TABLES,
        marts.STORE_DAILY_TOTALS,
        marts.STORE_DAY_ADJUSTMENTS,
    ),
    "stream_sliding_revenue": ([ONLINE_SALES], web_activity.SLIDING_REVENUE),
    "stream_order_sessions": ([ONLINE_SALES], web_activity.SESSIONS),
    "stream_spend_tiers": (SALES_TABLES, spend_tiers.CUSTOMER_TOTALS),
    "stream_cross_channel_returns": (SALES_TABLES, returns.RETURN_MATCHES),
}


def split_into_thirds(rows):
    return [
        rows[len(rows) * part // 3 : len(rows) * (part + 1) // 3] for part in range(3)
    ]


def run_with_restarts(job, input_dir, batches, result_spec):
    """Process three batches, interrupting the job before one commit and just after another."""
    first, second, third = batches
    write_tables(input_dir, first)
    job()
    write_tables(input_dir, second)
    with stopped_at(result_spec):
        job()
    with stopped_at(result_spec, after_commit=True):
        job()
    write_tables(input_dir, third)
    return job()


@pytest.mark.parametrize("name", JOBS)
def test_results_are_unaffected_by_batching_and_restarts(
    spark, warehouse, tmp_path, odd_rows, name
):
    (source_specs, result_spec, *side_specs), query = JOBS[name], getattr(queries, name)
    input_dir = tmp_path / "inputs"
    folder = write_tables(
        input_dir,
        {spec: rows for spec, rows in odd_rows.items() if spec not in source_specs},
    )
    batches = [
        {spec: split_into_thirds(odd_rows[spec])[part] for spec in source_specs}
        for part in range(3)
    ]
    result_df = run_with_restarts(
        lambda: query(spark, folder, warehouse.root), input_dir, batches, result_spec
    )
    assert_matches_sql(result_df, folder, getattr(sql, name.upper()))

    single_run_warehouse = Warehouse.at(spark)
    for spec in side_specs:
        query(spark, folder, single_run_warehouse.root)
        keys = to_sorted_tuples(single_run_warehouse.read(spec).select(*spec.key))
        assert keys and to_sorted_tuples(warehouse.read(spec).select(*spec.key)) == keys


def test_incremental_snapshots_are_merged_exactly_once(
    spark, warehouse, tmp_path, odd_rows
):
    history = odd_rows[CUSTOMER_HISTORY]
    snapshot_rows = odd_rows[schemas.CUSTOMER_SNAPSHOTS]
    input_dir = tmp_path / "inputs"
    folder = write_tables(input_dir, {CUSTOMER_HISTORY: history})
    snapshots = (snapshot_rows[:15], snapshot_rows[15:45], snapshot_rows[45:])
    merged_df = run_with_restarts(
        lambda: queries.stream_customer_history(spark, folder, warehouse.root),
        input_dir,
        [{schemas.CUSTOMER_SNAPSHOTS: rows} for rows in snapshots],
        CUSTOMER_HISTORY,
    )
    expected = by_hand.merge_snapshots_reference(
        history, snapshot_rows, skip_faulty_exports=False
    )
    by_hand.assert_same_history(merged_df, expected)
    invalid_row_ids = [
        row.row_id for row in snapshot_rows if not by_hand.registered_at(row)
    ]
    assert (
        column(warehouse.read(dimensions.QUARANTINED_CUSTOMER_ROWS), "row_id")
        == invalid_row_ids
    )


def test_each_tier_change_emits_one_notification(spark, warehouse, tmp_path):
    input_dir = tmp_path / "inputs"
    folder = write_tables(input_dir, {schemas.OFFLINE_SALES: []})
    order_batches = [
        [WebOrder("A", price=500), WebOrder("B", "C2")],
        [WebOrder("C", price=1_600), WebOrder("D", "C2")],
        [WebOrder("E", price=-100)],
    ]
    run_with_restarts(
        lambda: queries.stream_spend_tiers(spark, folder, warehouse.root),
        input_dir,
        [{ONLINE_SALES: rows} for rows in order_batches],
        spend_tiers.CUSTOMER_TOTALS,
    )
    assert to_sorted_tuples(warehouse.read(spend_tiers.TIER_NOTICES)) == [
        ("C1", 0, None, "Low", 500),
        ("C1", 1, "Low", "High", 2_100),
        ("C1", 2, "High", "Medium", 2_000),
        ("C2", 0, None, "Low", 10),
    ]


def test_parked_sales_load_into_fact_when_late_dimensions_arrive(
    spark, warehouse, tmp_path
):
    histories = {
        CUSTOMER_HISTORY: [CustomerVersion("r1")],
        PRODUCT_HISTORY: [ProductVersion("r1")],
    }
    orders = [WebOrder("A"), WebOrder("B", "C2"), WebOrder("C", "C2", "P2")]
    tables = {**histories, ONLINE_SALES: orders, schemas.OFFLINE_SALES: []}
    queries.stream_fact_sales(
        spark, write_tables(tmp_path / "inputs", tables), warehouse.root
    )

    histories[CUSTOMER_HISTORY].append(CustomerVersion("r2", "C2"))
    customers_df, products_df = (frame(spec, rows) for spec, rows in histories.items())
    with stopped_at(marts.PARKED_SALES):
        marts.reprocess_parked_sales(warehouse, customers_df, products_df)
    marts.reprocess_parked_sales(warehouse, customers_df, products_df)
    assert column(warehouse.read(FACT_SALES), "order_id") == ["A", "B"]
    parked_df = warehouse.read(marts.PARKED_SALES).select(
        "order_id", "missing_dimensions"
    )
    assert to_sorted_tuples(parked_df) == [("C", ["product"])]


def test_reads_new_file_with_old_modification_time(spark, warehouse, tmp_path):
    input_dir = tmp_path / "inputs"
    folder = write_tables(input_dir, {ONLINE_SALES: [WebOrder("A")]})
    queries.stream_order_sessions(spark, folder, warehouse.root)
    write_tables(input_dir, {ONLINE_SALES: [WebOrder("B")]})
    os.utime(max(input_dir.rglob("part-*")), (1, 1))
    sessions_df = queries.stream_order_sessions(spark, folder, warehouse.root)
    assert column(sessions_df, "order_count") == [2]


def test_batch_retries_on_commit_conflict(warehouse):
    def append_with_one_conflict(version, df, **metadata):
        if not version.number:
            warehouse.write(ONLINE_SALES, frame(ONLINE_SALES, [WebOrder("theirs")]))
        version.append(df, **metadata)

    batch = MicroBatch(warehouse, "orders", 0, frame(ONLINE_SALES, [WebOrder("ours")]))
    batch.change(ONLINE_SALES, append_with_one_conflict, batch.rows)
    assert column(warehouse.read(ONLINE_SALES), "order_id") == ["ours", "theirs"]


def test_streams_handle_order_on_max_date(spark, warehouse, tmp_path):
    input_dir = tmp_path / "inputs"
    max_date = date(9999, 12, 31)
    order = WebOrder("placeholder", order_date=at("9999-12-31 23:50"))
    store_return = StoreSale("T1", quantity=-1, transaction_date=max_date)
    for orders, sales in (
        ([order], []),
        ([order._replace(order_id="again")], [store_return]),
    ):
        folder = write_tables(
            input_dir, {ONLINE_SALES: orders, schemas.OFFLINE_SALES: sales}
        )
        matches_df = queries.stream_cross_channel_returns(spark, folder, warehouse.root)
        sessions_df = queries.stream_order_sessions(spark, folder, warehouse.root)
    assert to_sorted_tuples(matches_df.select("order_id", "days_between")) == [
        ("again", 0),
        ("placeholder", 0),
    ]
    assert column(sessions_df, "order_count") == [2]


def generate_bulk_tables(ids):
    """Generate one order, return, file and catalogue edit per ID, spread over two years."""
    dates_by_id = {n: date(2023, 1, 10) + timedelta(n % 700) for n in ids}
    return {
        ONLINE_SALES: [
            WebOrder(f"W{n}", f"C{n}", order_date=at(f"{dates_by_id[n]} 12:00"))
            for n in dates_by_id
        ],
        schemas.OFFLINE_SALES: [
            StoreSale(
                f"T{n}", "S1", f"C{n}", quantity=-1, transaction_date=dates_by_id[n]
            )
            for n in dates_by_id
        ],
        schemas.ONLINE_FILES: [
            json_file(n, make_json_order(f"N{n}")) for n in dates_by_id
        ],
        schemas.PRODUCT_CHANGES: [Edit(n, f"P{n}") for n in dates_by_id],
        PRODUCT_HISTORY: [],
    }


@pytest.mark.parametrize(
    ("name", "state"),
    [
        ("stream_spend_tiers", [spend_tiers.CUSTOMER_TOTALS]),
        ("stream_product_catalog", [dimensions.LIVE_CATALOG]),
        ("stream_order_sessions", [web_activity.SESSIONS]),
        (
            "stream_cross_channel_returns",
            [returns.RETURN_MATCHES, returns.MATCHABLE_SALES],
        ),
        ("stream_online_ingest", [ingest.KNOWN_ORDER_IDS]),
    ],
)
def test_single_row_batch_reads_and_writes_small_fraction_of_state(
    spark, warehouse, tmp_path, name, state
):
    input_dir = tmp_path / "inputs"
    query = getattr(queries, name)
    query(
        spark,
        write_tables(input_dir, generate_bulk_tables(range(1_400))),
        warehouse.root,
    )
    versions = [warehouse.table(spec).version() for spec in state]
    with patch.object(Table, "scan", autospec=True, side_effect=Table.scan) as scan_spy:
        with patch.object(
            StreamJob,
            "catch_up",
            lambda job, target: job.start(target).awaitTermination(),
        ):
            query(
                spark,
                write_tables(input_dir, generate_bulk_tables([1_750])),
                warehouse.root,
            )
    scanned_folders = {
        folder for call in scan_spy.call_args_list for folder in call.args[1]
    }

    for before in versions:
        after = before.table.version()
        assert 0 < len(scanned_folders & set(before.folders)) <= len(before.folders) / 8
        assert 0 < after.read_beyond(before).count() <= before.count() / 8
    assert state[-1] in STREAM_TABLES
    assert to_sorted_tuples(compact(after.table).read()) == to_sorted_tuples(
        after.read()
    )


def test_late_order_extends_session_started_months_earlier(spark, warehouse, tmp_path):
    input_dir = tmp_path / "inputs"
    for days in (["01-25", "02-20", "03-15", "04-10"], ["05-01"], ["07-20"]):
        orders = [WebOrder(day, order_date=at(f"2024-{day}")) for day in days]
        stream = Inputs(spark, write_tables(input_dir, {ONLINE_SALES: orders})).stream(
            ONLINE_SALES
        )
        sessions_df = web_activity.track_sessions(stream, timedelta(days=28)).catch_up(
            warehouse
        )
    assert column(sessions_df, "order_count") == [1, 5]


def test_small_appends_are_compacted_without_rewriting_large_folder(
    warehouse, monkeypatch
):
    monkeypatch.setattr("tillmart.plans.compaction.FOLDERS_PER_PARTITION", 3)
    backlog = [WebOrder(f"W{n}") for n in range(20_000)]
    initial_version = (
        warehouse.table(ONLINE_SALES).version().replace(frame(ONLINE_SALES, backlog))
    )
    for batch_id in range(6):
        order_df = frame(ONLINE_SALES, [WebOrder(str(batch_id))])
        MicroBatch(warehouse, "orders", batch_id, order_df).append(
            ONLINE_SALES, order_df
        )
    latest_version = initial_version.table.version()
    assert len(latest_version.folders) <= 4
    assert column(latest_version.read_beyond(initial_version), "order_id") == list(
        "012345"
    )
    assert latest_version.count() == 20_006
