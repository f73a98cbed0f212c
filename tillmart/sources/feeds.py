"""A common interface that lets the online and offline sales feeds share load logic."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions.clock import LoadWindow
from tillmart.operators.rows import first_per_key, last_per_key
from tillmart.schemas import (
    OFFLINE_LINES,
    OFFLINE_SALES,
    ONLINE_FILES,
    ONLINE_SALES,
    TableSpec,
)
from tillmart.sources.offline_feed import OFFLINE_FIELDS, offline_records
from tillmart.sources.online_feed import ONLINE_FIELDS, online_records
from tillmart.sources.violations import MALFORMED, UNREADABLE


@dataclass(frozen=True)
class Feed:
    """A sales feed: its raw source table, parser and target table.

    `records` parses raw input into rows with `file_id`, `record_no`, `received_at`, the typed
    `fields` (null if missing or malformed), `readable`, `well_formed`, `violations` and
    `raw_text`. `arrival` lists the columns that sort records in the order they were sent.
    """

    name: str
    deliveries: TableSpec
    sales: TableSpec
    records: Callable[[DataFrame], DataFrame]
    fields: tuple[str, ...]
    arrival: tuple[str, ...]
    time_field: str
    covered_by: Callable[[LoadWindow, str], Column]

    @property
    def sale_id(self) -> str:
        return self.sales.key[0]

    def in_window(self, window: LoadWindow) -> Column:
        return F.coalesce(self.covered_by(window, self.time_field), F.lit(False))

    def offences(self, window: LoadWindow) -> Column:
        """Return a record's violations that cause a load of `window` to reject its whole file.

        Records outside the window or with a missing date are not validated. Unreadable records
        and malformed dates still cause rejection, since those records might be in the window.
        """
        unknown_date_violations = F.filter(
            "violations",
            lambda violation: (violation.rule == UNREADABLE)
            | ((violation.rule == MALFORMED) & (violation.field == self.time_field)),
        )
        return F.when(self.in_window(window), F.col("violations")).otherwise(
            unknown_date_violations
        )

    def without_copies(self, records: DataFrame) -> DataFrame:
        """Drop exact duplicates, which can only occur if the raw table has no key."""
        return records if self.deliveries.key else records.distinct()

    def first_sent(self, records: DataFrame) -> DataFrame:
        """Return the earliest well-formed record for each sale."""
        return first_per_key(self._well_formed(records), [self.sale_id], self.arrival)

    def last_sent(self, records: DataFrame) -> DataFrame:
        """Return the latest well-formed record for each sale."""
        return last_per_key(self._well_formed(records), [self.sale_id], self.arrival)

    def _well_formed(self, records: DataFrame) -> DataFrame:
        lineage_cols = ["file_id", "record_no", "received_at"]
        return records.filter("well_formed").select(*self.fields, *lineage_cols)


ONLINE_FEED = Feed(
    name="online",
    deliveries=ONLINE_FILES,
    sales=ONLINE_SALES,
    records=online_records,
    fields=tuple(ONLINE_FIELDS),
    arrival=("file_id", "record_no"),
    time_field="order_date",
    covered_by=LoadWindow.covers_instant,
)

OFFLINE_FEED = Feed(
    name="offline",
    deliveries=OFFLINE_LINES,
    sales=OFFLINE_SALES,
    records=offline_records,
    fields=OFFLINE_FIELDS,
    arrival=("record_no",),
    time_field="transaction_date",
    covered_by=LoadWindow.covers_date,
)

FEEDS = (ONLINE_FEED, OFFLINE_FEED)
