"""Validity interval checks and merge previews for SCD Type 2 history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.operators.history import open_versions, version_order
from tillmart.operators.rows import labels_where, all_not_null, union_all
from tillmart.sources.customer_exports import TRACKED_COLUMNS


def find_interval_violations(history: DataFrame, dimension: str) -> DataFrame:
    """Find null starts, empty or inverted intervals, and gaps or overlaps between versions."""
    key = f"{dimension}_id"
    start = F.col("valid_from")
    end = F.col("valid_to")
    next_version = F.col("following")
    overlaps = (
        end.isNull()
        | next_version.valid_from.isNull()
        | (end > next_version.valid_from)
    )
    problems = labels_where(
        {
            "no_start": start.isNull(),
            "inverted": end <= start,
            "overlap": next_version.isNotNull() & overlaps,
            "gap": end < next_version.valid_from,
        }
    )
    versions = version_order(history, key).with_next(
        history, "following", F.struct(start)
    )
    return versions.select(
        F.lit(dimension).alias("dimension"),
        F.col(key).alias("key_value"),
        "record_id",
        F.explode(problems).alias("problem"),
    )


def preview_merge(export: DataFrame, history: DataFrame) -> DataFrame:
    """Classify each customer as 'new', 'changed', 'unchanged' or 'absent' in the export.

    An open row stays open only if it matches all of the customer's export rows. Counting both
    sides by name and email determines this without joining export rows to open rows.
    """
    group_cols = ["customer_id", *TRACKED_COLUMNS]
    state_counts = (
        union_all(
            export.filter(all_not_null(*group_cols)).select(
                *group_cols, F.lit(True).alias("exported")
            ),
            open_versions(history).select(*group_cols, F.lit(False).alias("exported")),
        )
        .groupBy(group_cols)
        .agg(
            F.count_if("exported").alias("listed"),
            F.count_if(~F.col("exported")).alias("open"),
        )
    )
    in_export = F.col("listed") > 0
    customer_counts = state_counts.groupBy("customer_id").agg(
        F.sum("listed").alias("export_rows"),
        F.sum("open").alias("open_rows"),
        F.count_if(in_export).alias("listed_states"),
        F.sum(F.when(in_export, F.col("open"))).alias("listed_open_rows"),
    )
    rows_to_close = (
        F.when(F.col("listed_states") > 1, F.col("open_rows"))
        .when(
            F.col("listed_states") == 1, F.col("open_rows") - F.col("listed_open_rows")
        )
        .otherwise(0)
    )
    status = (
        F.when(F.col("open_rows") == 0, "new")
        .when(F.col("export_rows") == 0, "absent")
        .when(rows_to_close > 0, "changed")
        .otherwise("unchanged")
    )
    return customer_counts.select(
        "customer_id",
        status.alias("status"),
        "export_rows",
        "open_rows",
        rows_to_close.alias("rows_to_close"),
    )
