"""Tests for merging, compacting and repairing SCD2 histories and loading dimensions from them."""

from datetime import datetime
from decimal import Decimal
from itertools import groupby

import pytest

from tests import by_hand
from tests.builders import CustomerVersion, Edit, Listing, ProductVersion, at, frame
from tests.by_hand import assert_same_history
from tests.compare import column, sort_rows, read_stored_rows, to_sorted_tuples
from tests.interference import stopped_at
from tillmart import schemas
from tillmart.plans import customers, queries
from tillmart.plans.dimensions import conflicts_spec, load_dimension
from tillmart.plans.outcome import PublishRefused
from tillmart.plans.setup import set_up
from tillmart.schemas import (
    CUSTOMER_HISTORY,
    CUSTOMER_SNAPSHOTS,
    CUSTOMERS,
    PRODUCT_HISTORY,
)
from tillmart.streaming.queries import stream_customer_history


@pytest.fixture(params=["small_tables", "odd_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def history(folder):
    return read_stored_rows(folder, CUSTOMER_HISTORY, CustomerVersion)


@pytest.fixture
def listings(folder):
    return read_stored_rows(folder, CUSTOMER_SNAPSHOTS, Listing)


def collect_timelines(history):
    ordered = sort_rows((row.customer_id, row.valid_from, row) for row in history)
    return [
        [row for *_, row in rows] for _, rows in groupby(ordered, lambda row: row[0])
    ]


def make_snapshots_df(*rows):
    return frame(CUSTOMER_SNAPSHOTS, rows)


def test_latest_snapshot_merge_matches_reference(spark, folder, history, listings):
    latest_ts = max(row.snapshot_at for row in listings)
    expected = by_hand.merge_snapshots_reference(
        history, [row for row in listings if row.snapshot_at == latest_ts]
    )
    assert_same_history(queries.load_customer_history(spark, folder), expected)


def test_snapshot_replay_matches_sequential_merges(
    spark, warehouse, folder, history, listings
):
    for _ in range(2):
        replayed = queries.replay_customer_snapshots(spark, folder, warehouse.root)
        assert_same_history(
            replayed, by_hand.merge_snapshots_reference(history, listings)
        )


def test_stream_merges_valid_rows_from_every_snapshot(spark, folder, history, listings):
    expected = by_hand.merge_snapshots_reference(
        history, listings, skip_faulty_exports=False
    )
    assert_same_history(stream_customer_history(spark, folder), expected)


def test_compaction_merges_only_contiguous_unchanged_versions(spark, folder, history):
    expected = []
    for first, *rest in collect_timelines(history):
        runs = [[first]]
        for row in rest:
            previous = runs[-1][-1]
            is_contiguous = row.valid_from and row.valid_from == previous.valid_to
            if not is_contiguous or (row.name, row.email) != (
                previous.name,
                previous.email,
            ):
                runs.append([])
            runs[-1].append(row)
        expected += [
            (*run[0]._replace(valid_to=run[-1].valid_to), len(run)) for run in runs
        ]
    assert to_sorted_tuples(
        queries.compact_customer_history(spark, folder)
    ) == sort_rows(expected)


def test_compaction_merges_versions_across_blocks_of_hot_key(warehouse):
    starts = [at(f"{year}-01-01") for year in range(2000, 2400)]
    versions = [
        CustomerVersion(f"r{n:03}", name="AB"[n >= 150], valid_from=start, valid_to=end)
        for n, (start, end) in enumerate(zip(starts, [*starts[1:], None]))
    ]
    warehouse.write(CUSTOMER_HISTORY, frame(CUSTOMER_HISTORY, versions))
    compacted = customers.compact_history(warehouse).select(
        "record_id", "valid_to", "versions"
    )
    assert to_sorted_tuples(compacted) == [
        ("r000", starts[150], 150),
        ("r150", None, 250),
    ]


def test_repair_makes_versions_contiguous_and_saves_dropped_rows(
    spark, warehouse, folder, history
):
    expected = []
    for rows in collect_timelines(history):
        deduped = list({row.valid_from: row for row in rows}.values())
        ends = [*(row.valid_from for row in deduped[1:]), deduped[-1].valid_to]
        expected += [
            (*row[:-1], end, end != row.valid_to) for row, end in zip(deduped, ends)
        ]
    repaired = queries.repair_customer_history(spark, folder, warehouse.root)
    assert to_sorted_tuples(repaired) == sort_rows(expected)
    assert not any(column(customers.repair_history(warehouse), "repaired"))
    dropped_ids = {row.record_id for row in history} - {row[0] for row in expected}
    assert column(warehouse.read(customers.DROPPED_VERSIONS), "record_id") == sorted(
        dropped_ids
    )


def test_refresh_resumes_after_failure_in_either_task(warehouse):
    table = warehouse.table(CUSTOMER_HISTORY)
    snapshots_df = make_snapshots_df(Listing(1, name="Ida"))
    table.version().replace(frame(CUSTOMER_HISTORY, [CustomerVersion("r1")]))
    with stopped_at(CUSTOMER_HISTORY):
        customers.refresh_customers(warehouse, snapshots_df)
    assert to_sorted_tuples(table.read()) == [CustomerVersion("r1")]
    with stopped_at(CUSTOMERS):
        customers.refresh_customers(warehouse, snapshots_df)
    assert column(
        customers.refresh_customers(warehouse, snapshots_df).read(), "name"
    ) == ["Ida"]
    assert table.version_numbers() == [1, 2]


def test_invalid_and_stale_snapshots_are_reported_and_leave_tables_unchanged(warehouse):
    customers.refresh_customers(warehouse, make_snapshots_df(Listing(1)))
    rejected = make_snapshots_df(
        Listing(2, at("2025-01-01"), name="Ida"),
        Listing(3, at("2025-02-01"), name="Ida"),
        Listing(4, at("2025-02-01"), "C2", registration_date="soon"),
    )
    assert customers.refresh_customers(warehouse, rejected).findings == 2
    assert to_sorted_tuples(
        warehouse.read(customers.REJECTED_EXPORTS).drop("snapshot_at")
    ) == [
        (2, "snapshot_at", "outdated", None),
        (4, "registration_date", "malformed", "soon"),
    ]
    for spec in (CUSTOMER_HISTORY, CUSTOMERS):
        assert warehouse.table(spec).version_numbers() == [1]


def test_strict_dimension_load_rejects_multiple_open_versions(warehouse):
    conflicting_versions = [CustomerVersion("r1"), CustomerVersion("r2", name="Ida")]
    warehouse.write(CUSTOMER_HISTORY, frame(CUSTOMER_HISTORY, conflicting_versions))
    with pytest.raises(PublishRefused):
        load_dimension(warehouse, CUSTOMER_HISTORY, CUSTOMERS, strict=True)
    assert to_sorted_tuples(warehouse.read(conflicts_spec(CUSTOMERS))) == [("C1", 2)]
    assert warehouse.table(CUSTOMERS).version_numbers() == []
    assert column(
        load_dimension(warehouse, CUSTOMER_HISTORY, CUSTOMERS).read(), "name"
    ) == ["Ida"]


def test_setup_creates_all_tables_and_seeds_only_products_without_an_open_version(
    warehouse,
):
    run_at = datetime(2025, 4, 2, 1)
    existing = [
        ProductVersion("r1", "SKU-START-2"),
        ProductVersion("r2", "SKU-00000001", valid_to=datetime(2024, 1, 1)),
    ]
    seeded = [
        ProductVersion(
            None, "SKU-START-1", "Starter tea", "Drinks", Decimal("12.75"), run_at
        ),
        ProductVersion(
            None, "SKU-00000001", "Starter rice", "Pantry", Decimal(30), run_at
        ),
    ]
    warehouse.write(PRODUCT_HISTORY, frame(PRODUCT_HISTORY, existing))
    for _ in range(2):
        assert_same_history(set_up(warehouse, run_at).read(), existing + seeded)
    for spec in (*schemas.STORED_TABLES, *schemas.DERIVED_TABLES):
        assert warehouse.table(spec).version_numbers()
