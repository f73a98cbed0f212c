"""Data-quality checks on source feeds, run before or alongside a load."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions.clock import LoadWindow, local_date
from tillmart.functions.money import total
from tillmart.operators.joins import lookup_join, prefilter_for_batch
from tillmart.operators.rows import union_all
from tillmart.session import materialize
from tillmart.sources.csv_lines import header_names
from tillmart.sources.customer_exports import parse_export_records
from tillmart.sources.feeds import OFFLINE_FEED, ONLINE_FEED, Feed
from tillmart.sources.online_feed import explode_online_files
from tillmart.sources.violations import DUPLICATE, violation


def find_feed_violations(feed: Feed, deliveries: DataFrame) -> DataFrame:
    """Return one row per record and invalid field, with the violated rule and the value."""
    invalid = feed.records(deliveries).filter(~F.col("well_formed"))
    return feed.without_copies(
        invalid.select("file_id", "record_no", F.inline_outer("violations"))
    )


def preview_load(feed: Feed, deliveries: DataFrame, window: LoadWindow) -> DataFrame:
    """Dry-run a load of `window`, returning the outcome, counts and revenue per non-empty file.

    A load silently drops records outside its window; this reports how many would be dropped.
    """
    in_window = F.col("inside")
    records = feed.records(deliveries).select(
        "file_id",
        "record_no",
        "price",
        feed.in_window(window).alias("inside"),
        (F.size(feed.offences(window)) > 0).alias("offends"),
    )
    status = F.when(F.bool_or("offends"), "rejected").when(
        F.bool_or(in_window), "accepted"
    )
    return (
        feed.without_copies(records)
        .groupBy(F.lit(feed.name).alias("feed"), "file_id")
        .agg(
            status.otherwise("out_of_window").alias("verdict"),
            F.count_if("offends").alias("offences"),
            F.count_if(in_window).alias("records_inside"),
            (F.count("record_no") - F.count_if(in_window)).alias("records_outside"),
            total(F.when(in_window, F.col("price"))).alias("revenue_inside"),
            total(F.when(~in_window, F.col("price"))).alias("revenue_outside"),
        )
    )


def detect_schema_drift(online_files: DataFrame, offline_lines: DataFrame) -> DataFrame:
    """Return the 'missing' and 'unknown' columns of each file relative to the expected schema."""
    json_records = explode_online_files(online_files).filter(F.isnotnull("record_no"))
    headers = offline_lines.select("file_id", "header_text").distinct()
    return union_all(
        _diff_columns(
            ONLINE_FEED.name, ONLINE_FEED.fields, json_records, F.map_keys("fields")
        ),
        _diff_columns(OFFLINE_FEED.name, OFFLINE_FEED.fields, headers, header_names()),
    )


def _diff_columns(
    feed_name: str, expected: Iterable[str], df: DataFrame, actual: Column
) -> DataFrame:
    expected = list(expected)
    name = F.col("column_name")
    problem = F.when(~F.col("is_present"), "missing").when(
        ~name.isin(expected), "unknown"
    )
    expected_then_actual = F.concat(F.lit(expected), F.coalesce(actual, F.array()))
    return (
        df.select(
            "file_id", F.posexplode(expected_then_actual).alias("place", "column_name")
        )
        .groupBy("file_id", "column_name")
        .agg((F.max("place") >= len(expected)).alias("is_present"))
        .select(
            F.lit(feed_name).alias("feed"),
            "file_id",
            "column_name",
            problem.alias("problem"),
        )
        .filter(F.isnotnull("problem"))
    )


def find_export_violations(snapshots: DataFrame) -> DataFrame:
    """Find nulls, malformed dates and duplicate customer ids in each export, by row and field."""
    key_cols = ["snapshot_at", "customer_id"]
    duplicate_keys = (
        snapshots.groupBy(key_cols)
        .agg(F.min("row_id").alias("first_row"), F.count("*").alias("listings"))
        .filter(F.col("listings") > 1)
    )
    duplicates = (
        lookup_join(snapshots, duplicate_keys, key_cols, "inner")
        .filter(F.col("row_id") > F.col("first_row"))
        .withColumn(
            "violations",
            F.array(violation("customer_id", DUPLICATE, F.col("customer_id"))),
        )
    )
    invalid = parse_export_records(snapshots).filter(~F.col("well_formed"))
    return union_all(invalid, duplicates).select(
        "row_id", "snapshot_at", F.inline_outer("violations")
    )


def reconcile_orders(
    files: DataFrame, stored: DataFrame, start: date, end: date
) -> DataFrame:
    """Reconcile the latest feed record for each online order with the stored row.

    An order is included if its date on either side is between `start` and `end`. The other side
    may fall outside the period, because a correction can change the order date.
    """

    def in_period(side: str) -> Column:
        return F.coalesce(
            local_date(f"{side}.order_date").between(start, end), F.lit(False)
        )

    values = F.struct(*(name for name in ONLINE_FEED.fields if name != "order_id"))
    latest_records = ONLINE_FEED.last_sent(ONLINE_FEED.records(files))
    source = materialize(latest_records.select("order_id", values.alias("sent")))
    target = stored.select("order_id", values.alias("kept"))
    out_of_period = target.filter(~in_period("kept"))
    redated = prefilter_for_batch(
        source.filter(in_period("sent")), out_of_period, ["order_id"]
    )
    status = (
        F.when(F.isnull("kept"), "feed_only")
        .when(F.isnull("sent"), "stored_only")
        .when(F.col("sent") == F.col("kept"), "equal")
        .otherwise("different")
    )
    return (
        source.join(
            union_all(target.filter(in_period("kept")), redated), "order_id", "full"
        )
        .filter(in_period("sent") | in_period("kept"))
        .select(
            "order_id",
            status.alias("status"),
            F.col("sent.price").alias("feed_price"),
            F.col("kept.price").alias("stored_price"),
        )
    )
