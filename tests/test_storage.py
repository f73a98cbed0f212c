"""Tests for warehouse table commits, versioning, concurrent writes and JDBC publishing."""

from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

import pytest

from tests.builders import frame
from tests.compare import column, to_sorted_tuples
from tillmart.schemas import TableSpec
from tillmart.session import run_concurrently
from tillmart.storage.database import Database
from tillmart.storage.merge import RowMismatchError, append_new, require_same_rows
from tillmart.storage.table import CommitConflict

DIARY_SPEC = TableSpec(
    "diary", "id int not null, day date, note string", ("id",), partition_by="day"
)
MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)


def entries(*ids, day=MAY, note=None):
    return frame(DIARY_SPEC, [(entry_id, day, note) for entry_id in ids])


@pytest.fixture
def table(warehouse):
    return warehouse.table(DIARY_SPEC)


def test_table_without_commits_is_empty_with_declared_schema(table):
    assert table.read().isEmpty()
    assert table.read().dtypes == [("id", "int"), ("day", "date"), ("note", "string")]


def test_reads_see_only_committed_data_and_old_versions_are_retained(table):
    table.version().replace(entries(1), step="first")
    table.stage(entries(2))
    assert column(table.read(), "id") == [1]
    assert table.version().replace(entries(3)).notes == {"step": "first"}
    assert [column(table.version(n).read(), "id") for n in table.version_numbers()] == [
        [1],
        [3],
    ]


def test_latest_version_is_resolved_for_any_commit_count(table):
    for expected_version in range(1, 20):
        assert table.version().commit([]).number == expected_version


def test_table_can_be_read_by_name(warehouse, table):
    table.version().replace(entries(1)).replace(entries(2, day=None))
    assert to_sorted_tuples(warehouse.read_by_name("diary")) == [(2, None, None)]
    assert to_sorted_tuples(warehouse.read_by_name("diary", 1)) == [(1, MAY, None)]
    with pytest.raises(LookupError):
        warehouse.read_by_name("diary", 3)


def test_write_from_stale_version_raises_commit_conflict(table):
    stale_version = table.version()
    table.version().append(entries(1))
    with pytest.raises(CommitConflict):
        stale_version.replace(entries(2))
    assert column(table.read(), "id") == [1]


def test_not_null_violation_aborts_commit(table):
    with pytest.raises(Exception, match="diary.id is null"):
        table.version().append(entries(1, None))
    assert table.version_numbers() == []


def test_replace_partitions_does_not_rewrite_other_partitions(table):
    df = entries(1).union(entries(2, day=JUNE)).union(entries(3, day=None))
    old_version = table.version().replace(df)
    new_version = old_version.replace_partitions(entries(4, day=None), [JUNE, None])
    changes_df = new_version.read_marking_changes(old_version, "written").drop("note")
    assert to_sorted_tuples(changes_df) == [(1, MAY, False), (4, None, True)]


def test_adopted_files_are_read_in_place_and_never_changed(table, tmp_path):
    existing_dir = tmp_path / "existing"
    entries(1).union(entries(2, day=JUNE)).write.parquet(str(existing_dir))
    original_contents = {path: path.read_bytes() for path in existing_dir.iterdir()}
    table.create(adopt=str(existing_dir)).version().replace_partitions(
        entries(3), [MAY]
    )
    assert column(table.create().read(), "id") == [2, 3]
    assert {
        path: path.read_bytes() for path in existing_dir.iterdir()
    } == original_contents


def test_adopting_missing_path_raises_file_not_found(table, tmp_path):
    with pytest.raises(FileNotFoundError):
        table.create(adopt=str(tmp_path / "nowhere"))
    assert table.version_numbers() == []


def test_sparse_table_coalesces_output_files(warehouse):
    sparse_spec = TableSpec("notes", DIARY_SPEC.columns, sparse=True)
    assert len(warehouse.write(sparse_spec, entries(1, 2, 3, 4)).inputFiles()) == 1


def test_draft_from_interrupted_commit_does_not_block_writes(table):
    Path(table.path, "versions", "_draft-stopped").mkdir(parents=True)
    assert table.version().append(entries(1)).number == 1


def test_concurrent_appends_from_same_version_keep_keys_unique(spark, table):
    base_version = table.version().append(entries(0))
    writers = (
        partial(append_new, base_version, entries(*range(n, n + 4))) for n in range(4)
    )
    assert sum(run_concurrently(spark, *writers)) == 6
    assert column(table.read(), "id") == list(range(7))


def test_row_comparison_ignores_order_but_not_duplicates_or_null_position():
    make_pairs_df = partial(frame, "one string, other string")
    require_same_rows(entries(1, 2), entries(2, 1))
    with pytest.raises(RowMismatchError):
        require_same_rows(entries(1, 1, 2), entries(1, 2, 2))
    with pytest.raises(RowMismatchError):
        require_same_rows(make_pairs_df([("a", None)]), make_pairs_df([(None, "a")]))


def test_jdbc_publish_replaces_rows_atomically(spark):
    database = Database.of_session(spark)
    assert database.publish(DIARY_SPEC, entries(1, 2)) == 2
    assert database.publish(DIARY_SPEC, entries(3, day=None, note="Zoë's " * 500)) == 1
    with pytest.raises(Exception, match="INTEGER"):
        database.publish(
            DIARY_SPEC, frame("id date, day date, note string", [(MAY, MAY, None)])
        )
    assert to_sorted_tuples(database.read("diary")) == [(3, None, "Zoë's " * 500)]


def test_duplicate_rows_staged_by_task_retry_are_not_published(spark, monkeypatch):
    original_write = Database._write
    write_counts = iter([2, 1])

    def write_with_duplicates(database, df, table, mode, **options):
        for _ in range(next(write_counts) if mode == "append" else 1):
            original_write(database, df, table, mode, **options)

    monkeypatch.setattr(Database, "_write", write_with_duplicates)
    database = Database.of_session(spark)
    database.publish(DIARY_SPEC, entries(1, 2))
    assert column(database.read("diary"), "id") == [1, 2]


def test_published_text_columns_support_sql_group_by(spark):
    database = Database.of_session(spark)
    database.publish(DIARY_SPEC, entries(1, 2, note="rain").union(entries(3)))
    counts_df = database.read(
        '(SELECT "note", COUNT(*) AS days FROM diary GROUP BY "note") counts'
    )
    assert to_sorted_tuples(counts_df) == [(None, 1), ("rain", 2)]


def test_long_text_is_not_truncated_after_publishing_short_text(spark):
    database = Database.of_session(spark)
    for note in ("x", "x" * 40_000):
        database.publish(
            replace(DIARY_SPEC, free_text=("note",)), entries(1, note=note)
        )
    assert column(database.read("diary"), "note") == ["x" * 40_000]
