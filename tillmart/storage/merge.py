"""Key-based inserts and merges, each committed atomically."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillmart.operators.joins import exclude_existing_keys
from tillmart.operators.rows import fingerprint
from tillmart.session import materialize
from tillmart.storage.table import CommitConflict, TableVersion


class RowMismatchError(RuntimeError):
    """The written rows do not match the source rows."""


def append_new(version: TableVersion, rows: DataFrame, **notes) -> int:
    """Append the rows whose keys are not yet in the table and return their count.

    `rows` must be unique by key. Concurrent writers are safe: on a commit conflict, the staged
    rows are anti-joined against the newly committed rows before retrying, so keys stay unique.
    """
    table, key = version.table, version.table.spec.key
    if version.has_files:
        rows = exclude_existing_keys(materialize(rows), version.read(), key)
    staged = table.stage(rows)
    while staged.row_count:
        try:
            version.commit([*version.folders, *staged.folders], **notes)
            break
        except CommitConflict:
            previous_folders, version = set(version.folders), table.version()
            committed = table.scan(set(version.folders) - previous_folders)
            staged = table.stage(
                exclude_existing_keys(table.scan(staged.folders), committed, key)
            )
    return staged.row_count


def merge_partitions(
    version: TableVersion,
    rows: DataFrame,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
    **notes,
) -> TableVersion:
    """Overwrite only the partitions affected by `rows` with `combine(existing_rows, rows)`."""
    if not version.has_files:
        return version.replace(rows, **notes)
    if not version.table.spec.partition_by:
        return version.replace(combine(version.read(), rows), **notes)
    rows = materialize(rows)
    partitions = version.table.partitions_of(rows)
    return version.replace_partitions(
        combine(version.read(partitions), rows), partitions, **notes
    )


def require_same_rows(expected: DataFrame, actual: DataFrame) -> None:
    """Raise `RowMismatchError` unless both DataFrames have the same rows, including duplicates."""
    expected_digest, actual_digest = (
        fingerprint(expected).union(fingerprint(actual)).collect()
    )
    if expected_digest != actual_digest:
        raise RowMismatchError(
            f"expected {expected_digest}, but the written files give {actual_digest}"
        )
