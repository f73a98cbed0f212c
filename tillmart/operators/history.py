"""SCD Type 2 histories: one row per version, valid from `valid_from` up to `valid_to`.

A version with a null `valid_to` is open. Conflicts between versions are resolved by the latest
`valid_from`, with nulls sorting earliest, and then by the greatest `record_id`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.functions.text import LOSSLESS_JSON_OPTIONS
from tillmart.operators.joins import lookup_join
from tillmart.operators.ordered import GroupOrder
from tillmart.operators.rows import last_per_key
from tillmart.session import materialize

VERSION_ORDER = ("valid_from", "record_id")


def open_versions(history: DataFrame) -> DataFrame:
    return history.filter(F.col("valid_to").isNull())


def current_versions(history: DataFrame, key: str, *value_cols: str) -> DataFrame:
    """Return `value_cols` from the latest open version of each key that has one."""
    required_cols = dict.fromkeys([key, *value_cols, *VERSION_ORDER])
    current = last_per_key(
        open_versions(history).select(*required_cols), [key], VERSION_ORDER
    )
    return current.select(key, *value_cols)


def version_order(history: DataFrame, key: str) -> GroupOrder:
    return GroupOrder.of(history, [key], VERSION_ORDER)


def apply_changes(
    open_rows: DataFrame, changes: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Merge a batch of changes and return the versions that replace a history's open rows.

    `changes` has one row per key and `valid_from`, with the new values and a `contested` flag for
    conflicting source values at that timestamp. A change closes every open version that differs
    in `tracked_cols`, or all of them if it is contested, and inserts a version if none stays open.

    After any change, all of the key's open versions have its tracked values. Only a key's first
    change is therefore compared with the history; later ones are compared with the previous
    change, so a whole backlog is merged in one pass. `changes` is read several times.
    """
    state = F.struct(*tracked_cols)
    order = GroupOrder.of(changes, [key], ["valid_from"])
    transitions = order.with_previous(changes, "state_before", state).filter(
        F.col("contested") | ~state.eqNullSafe(F.col("state_before"))
    )
    transitions = order.with_next(transitions, "valid_to", F.col("valid_from"))
    transitions = materialize(
        transitions.withColumn("is_first", F.isnull("state_before")).drop(
            "state_before"
        )
    )

    first_transitions = transitions.filter("is_first").select(
        key,
        F.when(~F.col("contested"), state).alias("agreed_state"),
        F.col("valid_from").alias("first_change"),
        F.col("valid_to").alias("second_change"),
    )
    is_unchanged = state.eqNullSafe(F.col("agreed_state"))
    joined = lookup_join(open_rows, first_transitions, [key])
    existing_versions = joined.withColumn(
        "valid_to",
        F.when(is_unchanged, F.col("second_change")).otherwise(F.col("first_change")),
    )

    existing_states = open_rows.select(
        key, *tracked_cols, F.lit(True).alias("is_redundant")
    ).distinct()
    new_versions = lookup_join(
        transitions.withColumn("is_redundant", F.col("is_first") & ~F.col("contested")),
        existing_states,
        [key, *tracked_cols, "is_redundant"],
        "left_anti",
    )
    return existing_versions.select(open_rows.columns).unionByName(
        with_record_ids(new_versions, open_rows, key).select(open_rows.columns)
    )


def with_record_ids(
    new_versions: DataFrame, prior_versions: DataFrame, key: str
) -> DataFrame:
    """Assign new versions deterministic IDs that are stable across task retries and reruns.

    Each ID hashes the key, `valid_from` and the key's greatest ID in `prior_versions`. The prior ID
    prevents a collision with a version from a previous run that has the same key and `valid_from`.
    """
    predecessors = prior_versions.groupBy(key).agg(
        F.max("record_id").alias("predecessor")
    )
    hash_input = F.to_json(
        F.struct(key, "valid_from", "predecessor"), LOSSLESS_JSON_OPTIONS
    )
    return (
        lookup_join(new_versions, predecessors, [key])
        .withColumn("record_id", F.sha2(hash_input, 224))
        .drop("predecessor")
    )


def merge_unchanged_versions(
    history: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Merge runs of contiguous versions that have identical values in `tracked_cols`.

    Each run keeps its first row, with the last row's `valid_to` and the row count in `versions`.
    """
    order = version_order(history, key)
    end_state = F.struct(*tracked_cols, F.col("valid_to").alias("moment"))
    start_state = F.struct(*tracked_cols, F.col("valid_from").alias("moment"))
    rows = order.with_previous(history, "before", end_state)
    rows = order.with_next(rows, "after", start_state)
    rows = order.with_totals_before(rows, position=F.lit(1))
    run_boundaries = materialize(
        rows.select(
            *history.columns,
            "position",
            (F.isnull("valid_from") | ~start_state.eqNullSafe(F.col("before"))).alias(
                "begins_run"
            ),
            (F.isnull("valid_to") | ~end_state.eqNullSafe(F.col("after"))).alias(
                "ends_run"
            ),
        ).filter(F.col("begins_run") | F.col("ends_run"))
    )
    version_end = F.struct("position", "valid_to")
    run_end = F.when(F.col("ends_run"), version_end).otherwise(F.col("next_edge"))
    return (
        order.with_next(run_boundaries, "next_edge", version_end)
        .filter("begins_run")
        .withColumns(
            {
                "valid_to": run_end.valid_to,
                "versions": run_end.position - F.col("position") + 1,
            }
        )
        .select(*history.columns, "versions")
    )


def repair_intervals(history: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key and `valid_from`, then end each version at the next `valid_from`.

    A key's last version keeps its `valid_to`. `repaired` flags rows whose `valid_to` changed.
    """
    deduplicated = last_per_key(history, [key, "valid_from"], ["record_id"])
    rows = version_order(history, key).with_next(
        deduplicated, "after", F.struct("valid_from")
    )
    new_valid_to = F.coalesce("after.valid_from", "valid_to")
    return rows.withColumns(
        {
            "valid_to": new_valid_to,
            "repaired": ~new_valid_to.eqNullSafe(F.col("valid_to")),
        }
    ).select(*history.columns, "repaired")
