"""Full snapshots of the customer list, each identified by its `snapshot_at`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.functions.clock import micros_to_timestamp
from tillmart.functions.forms import parse_local_time
from tillmart.operators.rows import evaluate_once, all_not_null
from tillmart.sources.violations import field_violation

# A change to these columns creates a new SCD Type 2 version. A new registration date alone does not.
TRACKED_COLUMNS = ("name", "email")

EXPORT_FIELDS = ("customer_id", *TRACKED_COLUMNS, "registration_date")


def latest_export(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot, filtering on a literal timestamp for predicate pushdown."""
    (latest_micros,) = snapshots.agg(F.unix_micros(F.max("snapshot_at"))).first()
    return snapshots.filter(F.col("snapshot_at") == micros_to_timestamp(latest_micros))


def parse_export_records(snapshots: DataFrame) -> DataFrame:
    """Parse and validate snapshot rows, adding `registered_at`, `well_formed` and `violations`."""
    typed_cols = {name: F.col(name) for name in EXPORT_FIELDS}
    typed_cols["registration_date"] = F.col("registered_at")
    violations = [
        field_violation(name, F.lit(True), F.col(name), value)
        for name, value in typed_cols.items()
    ]
    return (
        evaluate_once(
            snapshots, {"registered_at": parse_local_time(F.col("registration_date"))}
        )
        .withColumn("well_formed", all_not_null(*typed_cols.values()))
        .withColumn("violations", F.array_compact(F.array(*violations)))
    )


def build_export_changes(records: DataFrame) -> DataFrame:
    """Build one change record per snapshot and customer, in the schema `apply_changes` expects.

    Duplicates resolve to the row with the lowest `row_id`. The change is flagged as `contested`
    if the duplicates differ in any tracked column.
    """
    tracked_values = F.struct(*TRACKED_COLUMNS)
    attributes = F.struct(
        *TRACKED_COLUMNS, F.col("registered_at").alias("registration_date")
    )
    return (
        records.groupBy("customer_id", F.col("snapshot_at").alias("valid_from"))
        .agg(
            F.min_by(attributes, "row_id").alias("listing"),
            (F.min(tracked_values) != F.max(tracked_values)).alias("contested"),
        )
        .select("customer_id", "listing.*", "valid_from", "contested")
    )
