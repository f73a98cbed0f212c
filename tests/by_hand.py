"""Naive row-by-row reference implementations of the SCD Type 2 merges, used to verify the jobs."""

import re
from datetime import datetime
from itertools import groupby

from tests.builders import BUSINESS_TIMEZONE, CustomerVersion, ProductVersion
from tests.compare import sort_rows, to_sorted_tuples


def registered_at(listing):
    """Parse a snapshot row's registration timestamp, or return `None` if any field is invalid."""
    if None in listing or not re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", listing[-1]
    ):
        return None
    try:
        return datetime.fromisoformat(listing.registration_date).replace(
            tzinfo=BUSINESS_TIMEZONE
        )
    except ValueError:
        return None


def merge_snapshots_reference(history, snapshot_rows, skip_faulty_exports=True):
    history = list(history)
    for snapshot_at in sorted({row.snapshot_at for row in snapshot_rows}):
        snapshot = sorted(
            row for row in snapshot_rows if row.snapshot_at == snapshot_at
        )
        valid_rows = list(filter(registered_at, snapshot))
        if skip_faulty_exports and valid_rows != snapshot:
            continue
        for row in valid_rows:
            history = _close_changed_version(
                history, row.customer_id, (row.name, row.email), snapshot_at
            )
        for row in valid_rows:
            new_version = CustomerVersion(
                None, *row[2:5], registered_at(row), snapshot_at
            )
            history = _open_version(history, new_version)
    return history


def merge_edits(history, changes):
    def is_backdated(change):
        start_times = (
            row.valid_from for row in history if row.product_id == change.product_id
        )
        return any(start and change.changed_at <= start for start in start_times)

    valid_changes = [
        change for change in changes if None not in change and not is_backdated(change)
    ]
    valid_changes.sort(
        key=lambda change: (change.changed_at, change.product_id, change.change_id)
    )
    for (changed_at, product_id), group in groupby(
        valid_changes, lambda c: (c.changed_at, c.product_id)
    ):
        *_, change = group
        history = _close_changed_version(history, product_id, change[2:5], changed_at)
        history = _open_version(history, ProductVersion(None, *change[1:5], changed_at))
    return history


def _close_changed_version(history, key, values, changed_at):
    def has_changed(row):
        return (
            row[1] == key
            and row.valid_to is None
            and row[2 : 2 + len(values)] != values
        )

    return [
        row._replace(valid_to=changed_at) if has_changed(row) else row
        for row in history
    ]


def _open_version(history, new_version):
    has_open_version = any(
        row[1] == new_version[1] and row.valid_to is None for row in history
    )
    return history if has_open_version else [*history, new_version]


def assert_same_history(actual, expected):
    """Assert histories match: existing ids are unchanged, new ids (expected `None`) are unique."""
    rows = to_sorted_tuples(actual)
    existing_ids = {row.record_id for row in expected}
    assert len({row[0] for row in rows} - {None}) == len(rows)
    masked_rows = [row if row[0] in existing_ids else (None, *row[1:]) for row in rows]
    assert sort_rows(masked_rows) == sort_rows(expected)
