"""Maintain the customer history (SCD Type 2) and the customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.functions.clock import micros_to_timestamp
from tillmart.operators.history import repair_intervals, merge_unchanged_versions
from tillmart.plans.dimensions import load_dimension, merge_into_history
from tillmart.plans.outcome import LoadResult, report_findings
from tillmart.schemas import CUSTOMER_HISTORY, CUSTOMERS, TableSpec
from tillmart.session import materialize
from tillmart.sources.customer_exports import (
    TRACKED_COLUMNS,
    build_export_changes,
    parse_export_records,
)
from tillmart.sources.violations import violation
from tillmart.storage.merge import append_new
from tillmart.storage.table import TableVersion
from tillmart.storage.warehouse import Warehouse

REJECTED_EXPORTS = TableSpec(
    "rejected_exports",
    "snapshot_at timestamp, row_id bigint, field string, rule string, bad_value string",
    key=("snapshot_at",),
)

DROPPED_VERSIONS = TableSpec(
    "dropped_customer_versions", CUSTOMER_HISTORY.columns, ("record_id",)
)


def get_merged_export_times(history: TableVersion) -> list[int]:
    """Return the timestamps of the merged exports, in epoch microseconds and oldest first.

    Each export is a full customer snapshot, so there are few enough to track in commit metadata.
    """
    return history.notes.get("merged_exports", [])


def get_unmerged_records(history: TableVersion, snapshots_df: DataFrame) -> DataFrame:
    """Return the parsed records of exports not yet merged into the history.

    Exports must be merged in time order, so rows from an export older than the last merged one
    are flagged with the 'outdated' violation.
    """
    merged_times = get_merged_export_times(history)
    records_df = parse_export_records(
        snapshots_df.filter(~F.unix_micros("snapshot_at").isin(merged_times))
    )
    if not merged_times:
        return records_df
    is_outdated = F.col("snapshot_at") < micros_to_timestamp(merged_times[-1])
    updated_violations = F.array_append(
        "violations", violation("snapshot_at", "outdated")
    )
    return records_df.withColumns(
        {
            "well_formed": F.col("well_formed") & ~is_outdated,
            "violations": F.when(is_outdated, updated_violations).otherwise(
                F.col("violations")
            ),
        }
    )


def merge_records(
    history: TableVersion, records_df: DataFrame, export_times: list[int]
) -> TableVersion:
    """Merge the records of the given exports, saving their timestamps in the same commit."""
    if not export_times:
        return history
    changes_df = build_export_changes(
        records_df.filter(F.unix_micros("snapshot_at").isin(export_times))
    )
    merged_times = [*get_merged_export_times(history), *sorted(export_times)]
    return merge_into_history(
        history, changes_df, "customer_id", TRACKED_COLUMNS, merged_exports=merged_times
    )


def merge_exports(warehouse: Warehouse, snapshots_df: DataFrame) -> LoadResult:
    """Merge one export, or a backlog in time order, into the customer history.

    An export with any invalid row is reported and rejected in full. Exports that have already
    been merged are skipped.
    """
    history = warehouse.table(CUSTOMER_HISTORY).version()
    records_df = get_unmerged_records(history, snapshots_df)
    first_violation = F.struct("row_id", F.get("violations", 0).alias("violation"))
    exports_df = materialize(
        records_df.groupBy("snapshot_at").agg(
            F.min(F.when(~F.col("well_formed"), first_violation)).alias("offence")
        )
    )
    rejected_df = exports_df.filter(F.isnotnull("offence")).select(
        "snapshot_at", "offence.row_id", "offence.violation.*"
    )
    findings = report_findings(warehouse, REJECTED_EXPORTS, rejected_df)
    valid_exports = (
        exports_df.filter(F.isnull("offence"))
        .select(F.unix_micros("snapshot_at"))
        .collect()
    )
    return LoadResult(
        merge_records(history, records_df, [micros for (micros,) in valid_exports]),
        findings,
    )


def refresh_customers(
    warehouse: Warehouse, snapshots_df: DataFrame, strict: bool = False
) -> LoadResult:
    """Merge exports into the history, then rebuild the dimension if it is stale.

    Each step tracks its progress in its table's metadata, so a run interrupted between them
    resumes at the second. Returns the dimension version and the number of rejected exports.
    """
    merge_result = merge_exports(warehouse, snapshots_df)
    dimension = warehouse.table(CUSTOMERS).version()
    if dimension.notes.get("history_version") != merge_result.version.number:
        dimension = load_dimension(
            warehouse, CUSTOMER_HISTORY, CUSTOMERS, strict
        ).version
    return LoadResult(dimension, merge_result.findings)


def compact_history(warehouse: Warehouse) -> DataFrame:
    """Merge consecutive unchanged versions and return the history with a `versions` column."""
    history = warehouse.table(CUSTOMER_HISTORY).version()
    compacted_df = materialize(
        merge_unchanged_versions(history.read(), "customer_id", TRACKED_COLUMNS)
    )
    history.replace(compacted_df)
    return compacted_df


def repair_history(warehouse: Warehouse) -> DataFrame:
    """Fix validity gaps and overlaps, and return the history with changed rows flagged `repaired`.

    Versions superseded by another with the same start time are archived before being removed.
    """
    history = warehouse.table(CUSTOMER_HISTORY).version()
    repaired_df = materialize(repair_intervals(history.read(), "customer_id"))
    dropped_df = history.read().join(repaired_df, "record_id", "left_anti")
    append_new(warehouse.table(DROPPED_VERSIONS).version(), dropped_df)
    history.replace(repaired_df)
    return repaired_df
