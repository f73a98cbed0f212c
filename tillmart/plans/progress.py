"""Detect which sales dates have changed since a derived table was last refreshed.

A refresh commits its checkpoint atomically with its data, so the checkpoint is never ahead of the
data. Affected dates are overwritten rather than appended to, which makes reruns idempotent.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.functions.clock import micros_to_timestamp
from tillmart.operators.sales import FactSources, union_channels
from tillmart.schemas import CUSTOMERS, OFFLINE_SALES, ONLINE_SALES, PRODUCTS
from tillmart.storage.table import TableVersion
from tillmart.storage.warehouse import Warehouse


@dataclass(frozen=True)
class PublishedSources(FactSources):
    """Fact sources whose sales tables are pinned to specific warehouse `versions`."""

    versions: tuple[TableVersion, TableVersion]


def published_sources(warehouse: Warehouse) -> PublishedSources:
    """Return the warehouse's current sales tables and dimensions."""
    online, offline = (
        warehouse.table(spec).version() for spec in (ONLINE_SALES, OFFLINE_SALES)
    )
    dimensions = map(warehouse.read, (CUSTOMERS, PRODUCTS))
    return PublishedSources(online.read, offline.read, *dimensions, (online, offline))


@dataclass(frozen=True)
class PendingRefresh:
    """The `days` to rebuild (`None` for all) and the checkpoint (`mark`) to commit with them."""

    days: set[date | None] | None
    mark: Mapping[str, object]

    @classmethod
    def of(
        cls, mart: TableVersion, sources: FactSources, checkpoint_key: str
    ) -> PendingRefresh:
        """Find changes since the checkpoint stored under `checkpoint_key` in the mart metadata."""
        checkpoint = mart.notes.get(checkpoint_key) or {}
        if isinstance(sources, PublishedSources):
            return cls._by_commits(sources.versions, checkpoint.get("versions"))
        return cls._by_load_time(sources.sales(), mart, checkpoint)

    @classmethod
    def _by_commits(
        cls, current: tuple[TableVersion, TableVersion], last_versions: list[int] | None
    ) -> PendingRefresh:
        """Diff only the files added or removed since `last_versions`. Also detects corrections."""
        new_checkpoint = {"versions": [version.number for version in current]}
        if not last_versions:
            return cls(None, new_checkpoint)
        previous = [
            latest.table.version(number)
            for latest, number in zip(current, last_versions)
        ]
        added = union_channels(*map(TableVersion.read_beyond, current, previous))
        removed = union_channels(*map(TableVersion.read_beyond, previous, current))
        changed = added.exceptAll(removed).union(removed.exceptAll(added))
        days = changed.select(F.unix_date("order_date")).distinct().collect()
        return cls(_day_numbers_to_dates(day for (day,) in days), new_checkpoint)

    @classmethod
    def _by_load_time(
        cls, sales: DataFrame, mart: TableVersion, checkpoint: Mapping
    ) -> PendingRefresh:
        """Without a commit log, find new sales by `created_at` watermark and reconcile counts."""
        is_new = F.col("created_at") > micros_to_timestamp(checkpoint.get("through"))
        max_ts = F.unix_micros(F.max("created_at")).alias("newest")
        epoch_day = F.unix_date("order_date")
        stats = (
            sales.groupBy(epoch_day)
            .agg(F.count("*"), F.count_if(is_new), max_ts)
            .collect()
        )
        sale_count = sum(count for _, count, _, _ in stats)
        watermark = max((row.newest or 0 for row in stats), default=0)
        new_checkpoint = {"through": watermark, "sale_count": sale_count}
        if "through" not in checkpoint:
            return cls(None, new_checkpoint)
        days = {day for day, _, new_count, _ in stats if new_count}
        # A slow load can commit after one with a later run time, landing rows below the watermark.
        if (
            checkpoint["sale_count"] + sum(new_count for _, _, new_count, _ in stats)
            != sale_count
        ):
            mart_counts = (
                mart.read().groupBy(epoch_day).agg(F.sum("total_order")).collect()
            )
            days |= {
                day
                for day, _ in {row[:2] for row in stats} ^ set(map(tuple, mart_counts))
            }
        return cls(_day_numbers_to_dates(days), new_checkpoint)


def _day_numbers_to_dates(epoch_days: Iterable[int | None]) -> set[date | None] | None:
    """Convert epoch days to dates, or return `None` (full rebuild) if any overflows `date`."""
    try:
        return {
            None if day is None else date(1970, 1, 1) + timedelta(day)
            for day in epoch_days
        }
    except OverflowError:
        return None
