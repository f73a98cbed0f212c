"""SCD Type 2 steps shared by both dimensions: merge changes and load the current rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.operators.history import apply_changes, current_versions
from tillmart.plans.outcome import LoadResult, report_findings
from tillmart.quality.keys import find_duplicate_keys
from tillmart.schemas import OPEN_PARTITION, TableSpec
from tillmart.session import materialize
from tillmart.storage.table import TableVersion
from tillmart.storage.warehouse import Warehouse


def conflicts_spec(dimension_spec: TableSpec) -> TableSpec:
    """Return the spec of the table that lists a dimension's IDs with multiple open versions."""
    return TableSpec(
        f"{dimension_spec.name}_findings", "key_value string, row_count bigint"
    )


def merge_into_history(
    history: TableVersion,
    changes_df: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    **metadata,
) -> TableVersion:
    """Close old versions and insert new ones in one commit, rewriting only the open partition."""
    merged_df = apply_changes(
        history.read(OPEN_PARTITION), materialize(changes_df), key, tracked_cols
    )
    return history.replace_partitions(merged_df, OPEN_PARTITION, **metadata)


def load_dimension(
    warehouse: Warehouse,
    history_spec: TableSpec,
    dimension_spec: TableSpec,
    strict: bool = False,
) -> LoadResult:
    """Overwrite a dimension with the current version of each ID in its history.

    IDs with multiple open versions are reported. They fail the load if `strict`; otherwise the
    latest version is used. The source history version is saved in the dimension's commit metadata.
    """
    (key,) = dimension_spec.key
    source = warehouse.table(history_spec).version()
    target = warehouse.table(dimension_spec).version()
    open_df = source.read(OPEN_PARTITION)
    conflicts_df = find_duplicate_keys(open_df, F.col(key))
    findings = report_findings(
        warehouse, conflicts_spec(dimension_spec), conflicts_df, strict
    )
    value_cols = (name for name in dimension_spec.schema.names if name != key)
    current_df = current_versions(open_df, key, *value_cols)
    return LoadResult(
        target.replace(current_df, history_version=source.number), findings
    )
