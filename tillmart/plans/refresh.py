"""Run the end-to-end refresh, from raw inputs to the daily mart and the three standard reports."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from tillmart.functions.clock import LoadWindow, to_business_time
from tillmart.plans.customers import merge_exports
from tillmart.plans.dimensions import load_dimension
from tillmart.plans.fact import publish_fact
from tillmart.plans.mart import publish_mart
from tillmart.plans.outcome import LoadResult
from tillmart.plans.progress import published_sources
from tillmart.plans.sales_loads import load_sales
from tillmart.reports.customers import new_customer_spend_tiers
from tillmart.reports.products import top_categories
from tillmart.reports.revenue import monthly_revenue
from tillmart.schemas import (
    CUSTOMER_HISTORY,
    CUSTOMER_SNAPSHOTS,
    CUSTOMERS,
    FACT_SALES,
    MART_SALES_DAILY,
    PRODUCT_HISTORY,
    PRODUCTS,
    TableSpec,
)
from tillmart.session import run_concurrently
from tillmart.sources.customer_exports import latest_export
from tillmart.sources.drop_folder import DropFolder
from tillmart.sources.feeds import OFFLINE_FEED, ONLINE_FEED, Feed
from tillmart.sources.inputs import Inputs
from tillmart.storage.files import Folder
from tillmart.storage.warehouse import Warehouse

MONTHLY_REVENUE = TableSpec(
    "report_monthly_revenue",
    "year_ int, month_ int, transaction_type string, store_id string, total_revenue decimal(28,2)",
)
TOP_CATEGORIES = TableSpec(
    "report_top_categories", "category string, total_order bigint, rank_total_order int"
)
SPEND_TIERS = TableSpec(
    "report_spend_tiers",
    "customer_id string, total_purchase decimal(28,2), purchase_category string",
)


@dataclass(frozen=True)
class RunLog:
    """Log under `runs/` with one entry per job attempt. Runs are keyed by run time and window."""

    folder: Folder

    @classmethod
    def of(cls, warehouse: Warehouse, window: LoadWindow) -> RunLog:
        timestamps = (to_business_time(window.run_at), *window.bounds())
        run_id = "_".join(f"{ts.astimezone(UTC):%Y%m%dT%H%M%SZ}" for ts in timestamps)
        return cls(Folder(warehouse.spark, warehouse.path("runs", run_id)))

    def entries(self) -> list[dict]:
        entries = map(self.folder.read_entry, self.folder.names())
        return sorted(entries, key=lambda entry: entry["ended_at"])

    def once(self, table: TableSpec, job: Callable[[], LoadResult]) -> None:
        """Run the job that publishes `table`, unless it has already succeeded in this run."""
        if table.name in self.folder.names():
            return
        try:
            result = job()
            counts = {"row_count": result.version.count(), "findings": result.findings}
        except Exception as error:
            self._record(
                f"{table.name}-{uuid.uuid4().hex}", table, "failed", error=str(error)
            )
            raise
        self._record(
            table.name, table, "finished", version=result.version.number, **counts
        )

    def _record(
        self, entry_name: str, table: TableSpec, status: str, **details
    ) -> None:
        ended_at = datetime.now(UTC).isoformat()
        self.folder.claim_entry(
            entry_name,
            {"job": table.name, "status": status, "ended_at": ended_at, **details},
        )


def refresh_all(
    inputs: Inputs | DropFolder,
    warehouse: Warehouse,
    window: LoadWindow,
    strict: bool = False,
) -> DataFrame:
    """Run all loads in dependency order and return the mart.

    Independent loads run concurrently. Rejected files and snapshots are recorded without blocking
    the pipeline. Rerunning with the same window runs only the unfinished jobs.
    """
    spark = warehouse.spark
    run_once = RunLog.of(warehouse, window).once

    def refresh_dimension(history: TableSpec, dimension: TableSpec) -> None:
        run_once(
            dimension, lambda: load_dimension(warehouse, history, dimension, strict)
        )

    def refresh_customers() -> None:
        snapshots = inputs.read(CUSTOMER_SNAPSHOTS)
        run_once(
            CUSTOMER_HISTORY, lambda: merge_exports(warehouse, latest_export(snapshots))
        )
        refresh_dimension(CUSTOMER_HISTORY, CUSTOMERS)

    def load_feed(feed: Feed) -> None:
        run_once(
            feed.sales,
            lambda: load_sales(warehouse, feed, inputs.read(feed.deliveries), window),
        )

    def publish_report(spec: TableSpec, df: DataFrame) -> None:
        run_once(spec, lambda: LoadResult(warehouse.table(spec).version().replace(df)))

    run_concurrently(
        spark,
        refresh_customers,
        partial(refresh_dimension, PRODUCT_HISTORY, PRODUCTS),
        partial(load_feed, ONLINE_FEED),
        partial(load_feed, OFFLINE_FEED),
    )
    sources = published_sources(warehouse)
    run_once(FACT_SALES, lambda: publish_fact(warehouse, sources, strict))

    fact_version = warehouse.table(FACT_SALES).version()
    fact = fact_version.read()
    run_concurrently(
        spark,
        partial(
            run_once,
            MART_SALES_DAILY,
            lambda: publish_mart(warehouse, fact_version, strict),
        ),
        partial(publish_report, MONTHLY_REVENUE, monthly_revenue(fact)),
        partial(publish_report, TOP_CATEGORIES, top_categories(fact, sources.products)),
        partial(publish_report, SPEND_TIERS, new_customer_spend_tiers(fact)),
    )
    return warehouse.read(MART_SALES_DAILY)
