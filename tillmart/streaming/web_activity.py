"""Streaming aggregations of web orders: sliding-window revenue and sessionization."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmart.functions.clock import (
    local_date,
    duration_to_micros,
    month_start,
    months_spanned,
)
from tillmart.functions.money import total
from tillmart.operators.joins import lookup_join
from tillmart.schemas import TableSpec
from tillmart.session import materialize
from tillmart.storage.merge import merge_partitions
from tillmart.storage.table import TableVersion
from tillmart.streaming.runner import MicroBatch, StreamJob

SLIDING_REVENUE = TableSpec(
    "sliding_revenue",
    """window_start timestamp, window_end timestamp, order_count bigint, units bigint,
    revenue decimal(28,2)""",
    key=("window_start",),
    partition_by="month",
    derive_partition=lambda: month_start(local_date("window_start")),
)


def _get_local_month(timestamp_col: Column | str) -> Column:
    return month_start(local_date(timestamp_col))


def _get_session_month() -> Column:
    """Return the session's partition month, or null for the rare sessions that span months."""
    start_month = _get_local_month("session_start")
    end_month = _get_local_month("session_end")
    return F.when(start_month == end_month, start_month)


SESSIONS = TableSpec(
    "order_sessions",
    """customer_id string, session_start timestamp, session_end timestamp, order_count bigint,
    revenue decimal(28,2)""",
    key=("customer_id", "session_start"),
    partition_by="month",
    derive_partition=_get_session_month,
)


def track_sliding_revenue(
    orders: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> StreamJob:
    """Maintain order count, units and revenue per sliding window.

    Spark's built-in aggregation state is safe here without a watermark, because it grows with
    the number of windows rather than the number of orders.
    """
    windows = (
        orders.groupBy(F.window("order_date", window_duration, slide_duration))
        .agg(F.count("*"), F.sum("quantity"), total("price"))
        .select("window.start", "window.end", "*")
        .drop("window")
        .toDF(*SLIDING_REVENUE.schema.names)
    )

    def repartition_by_month(df: DataFrame) -> DataFrame:
        """Repartition by month, since stateful streams run without AQE partition coalescing."""
        return df.repartition(SLIDING_REVENUE.partition())

    def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return repartition_by_month(
            existing.join(updates, "window_start", "left_anti").unionByName(updates)
        )

    def process_batch(batch: MicroBatch) -> None:
        # State is updated only when the batch is evaluated, so materialize it even on a replay.
        updates = materialize(batch.rows)
        batch.change(
            SLIDING_REVENUE, merge_partitions, repartition_by_month(updates), upsert
        )

    return StreamJob(
        "sliding_revenue", windows, process_batch, SLIDING_REVENUE, output_mode="update"
    )


def merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each customer's sessions that are at most `gap` apart.

    Sessions that start in the same time bucket of length `gap` always merge, so they are
    pre-aggregated before the shuffle. The window function then processes at most one row per
    bucket, even for the guest account.
    """
    start = F.unix_micros("session_start")
    gap_micros = duration_to_micros(gap)
    agg_exprs = (
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("order_count").alias("order_count"),
        total("revenue").alias("revenue"),
    )
    window = Window.partitionBy("customer_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.groupBy(
            "customer_id", (start - F.pmod(start, gap_micros)).alias("slot")
        )
        .agg(*agg_exprs)
        .withColumn("after_pause", start - F.unix_micros(max_previous_end) > gap_micros)
        .withColumn("pauses", F.count_if("after_pause").over(window))
        .groupBy("customer_id", "pauses")
        .agg(*agg_exprs)
        .drop("pauses")
    )


def track_sessions(
    orders: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> StreamJob:
    """Sessionize each customer's orders. A late order may extend a session or merge two."""

    def upsert_sessions(
        version: TableVersion, new_sessions: DataFrame, **metadata
    ) -> TableVersion:
        if not version.has_files:
            return version.replace(new_sessions, **metadata)
        new_sessions = materialize(new_sessions)
        start = F.unix_micros("session_start")
        end = F.unix_micros("session_end")
        start_month = _get_local_month(
            F.timestamp_micros(start - duration_to_micros(gap))
        )
        end_month = _get_local_month(F.timestamp_micros(end + duration_to_micros(gap)))
        partitions = [None, *months_spanned(new_sessions, start_month, end_month)]
        existing = version.read(partitions)
        customers = new_sessions.select("customer_id").distinct()
        affected = lookup_join(existing, customers, ["customer_id"], "left_semi")
        unaffected = lookup_join(existing, customers, ["customer_id"], "left_anti")
        merged = merge_sessions(affected.unionByName(new_sessions), gap)
        return version.replace_partitions(
            unaffected.unionByName(merged), partitions, **metadata
        )

    def process_batch(batch: MicroBatch) -> None:
        single_order_sessions = (
            batch.rows.filter(F.isnotnull("order_date"))
            .select("customer_id", "order_date", "order_date", F.lit(1), "price")
            .toDF(*SESSIONS.schema.names)
        )
        batch.change(
            SESSIONS, upsert_sessions, merge_sessions(single_order_sessions, gap)
        )

    return StreamJob("order_sessions", orders, process_batch, SESSIONS)
