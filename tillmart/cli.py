"""Command-line interface for schedulers, with one command per job on a persistent warehouse."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillmart.functions.clock import LoadWindow, to_business_time
from tillmart.models import queries as model_queries
from tillmart.plans import customers, fact, mart, products, rebuilds, sales_loads
from tillmart.plans import queries as plan_queries
from tillmart.plans.adoption import adopt_tables
from tillmart.plans.compaction import TARGET_FILE_BYTES, compact
from tillmart.plans.delivery import deliver
from tillmart.plans.dimensions import load_dimension
from tillmart.plans.erasure import erase_inactive
from tillmart.plans.exports import CSV_EXPORT, JSON_EXPORT, export_channels
from tillmart.plans.outcome import PublishRefused
from tillmart.plans.progress import published_sources
from tillmart.plans.refresh import refresh_all
from tillmart.plans.renames import propagate_names
from tillmart.plans.setup import set_up
from tillmart.quality import queries as quality_queries
from tillmart.quality.sales import control_totals
from tillmart.reports import queries as report_queries
from tillmart.schemas import (
    CUSTOMER_SNAPSHOTS,
    DERIVED_TABLES,
    FACT_SALES,
    MART_SALES_DAILY,
    PRODUCT_CHANGES,
    PRODUCT_HISTORY,
    PRODUCTS,
    STORED_TABLES,
)
from tillmart.session import build_session, materialize
from tillmart.sources import queries as source_queries
from tillmart.sources.drop_folder import DropFolder
from tillmart.sources.feeds import FEEDS
from tillmart.sources.inputs import Inputs
from tillmart.storage.database import Database
from tillmart.storage.warehouse import Warehouse
from tillmart.streaming import queries as stream_queries
from tillmart.streaming.marts import reprocess_parked_sales
from tillmart.streaming.tables import STREAM_TABLES

_log = logging.getLogger("tillmart")

_FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}
_TABLES_BY_NAME = {
    spec.name: spec for spec in (*STORED_TABLES, *DERIVED_TABLES, *STREAM_TABLES)
}

_QUERY_MODULES = (
    source_queries,
    plan_queries,
    quality_queries,
    report_queries,
    stream_queries,
    model_queries,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the `queries` modules' public functions by name. Each takes a session and a folder."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _get_input_source(warehouse: Warehouse, options: Namespace) -> Inputs | DropFolder:
    if options.files:
        return DropFolder(warehouse, options.files)
    return Inputs(warehouse.spark, options.tables)


def _get_load_window(options: Namespace) -> LoadWindow:
    window = LoadWindow(to_business_time(options.run_at), options.start, options.end)
    _log.info("run at %s, covering %s to %s", window.run_at, *window.bounds())
    return window


def _setup(warehouse: Warehouse, options: Namespace) -> None:
    """Create missing tables and seed the initial products."""
    if options.adopt:
        inputs = Inputs(warehouse.spark, options.adopt)
        if not (existing_specs := list(filter(inputs.has, STORED_TABLES))):
            raise SystemExit(f"{options.adopt} holds no sales or history table")
        locations = {spec: inputs.path(spec) for spec in existing_specs}
        findings_df = adopt_tables(warehouse, locations, options.strict)
        if options.strict and (example := findings_df.first()):
            raise PublishRefused(
                f"tables with findings were not adopted, such as {example}"
            )
    set_up(warehouse, to_business_time())


def _load_sales(warehouse: Warehouse, options: Namespace) -> int:
    """Append one feed's sales for the load window, accepting or rejecting each file as a whole."""
    feed = _FEEDS_BY_NAME[options.feed]
    deliveries = _get_input_source(warehouse, options).read(feed.deliveries)
    return sales_loads.load_sales(
        warehouse, feed, deliveries, _get_load_window(options)
    ).findings


def _load_records(warehouse: Warehouse, options: Namespace) -> None:
    """Append valid records from both feeds and quarantine invalid ones."""
    source = _get_input_source(warehouse, options)
    deliveries = {feed: source.read(feed.deliveries) for feed in FEEDS}
    sales_loads.load_with_quarantine(
        warehouse, deliveries, to_business_time(options.run_at)
    )


def _correct_sales(warehouse: Warehouse, options: Namespace) -> None:
    """Replace stored sales with their latest resent records."""
    feed = _FEEDS_BY_NAME[options.feed]
    deliveries = _get_input_source(warehouse, options).read(feed.deliveries)
    sales_loads.merge_corrections(
        warehouse, feed, deliveries, to_business_time(options.run_at)
    )


def _load_customers(warehouse: Warehouse, options: Namespace) -> int:
    """Merge new customer snapshots into the history table and rebuild the dimension."""
    snapshots_df = _get_input_source(warehouse, options).read(CUSTOMER_SNAPSHOTS)
    return customers.refresh_customers(warehouse, snapshots_df, options.strict).findings


def _load_products(warehouse: Warehouse, options: Namespace) -> None:
    """Merge any catalogue changes, then rebuild the product dimension."""
    if options.edits:
        changes_df = Inputs(warehouse.spark, options.edits).read(PRODUCT_CHANGES)
        products.merge_edits(warehouse, changes_df)
    load_dimension(warehouse, PRODUCT_HISTORY, PRODUCTS, options.strict)


def _load_fact(warehouse: Warehouse, options: Namespace) -> None:
    """Rebuild the sales fact table from both channels."""
    fact.publish_fact(warehouse, published_sources(warehouse), options.strict)


def _backfill_fact(warehouse: Warehouse, options: Namespace) -> None:
    """Backfill the sales fact table for a date range."""
    sources = published_sources(warehouse)
    fact.backfill_fact(warehouse, sources, options.start, options.end, options.strict)


def _load_mart(warehouse: Warehouse, options: Namespace) -> None:
    """Rebuild the daily mart from the sales fact table."""
    mart.publish_mart(warehouse, warehouse.table(FACT_SALES).version(), options.strict)


def _backfill_mart(warehouse: Warehouse, options: Namespace) -> None:
    """Backfill the daily mart from the sales fact table for a date range."""
    mart.backfill_mart(warehouse, options.start, options.end, options.strict)


def _update_mart(warehouse: Warehouse, options: Namespace) -> None:
    """Recompute the daily mart for dates affected by newly loaded sales."""
    mart.refresh_mart(warehouse, published_sources(warehouse), options.strict)


def _backfill(warehouse: Warehouse, options: Namespace) -> None:
    """Backfill the fact table and mart together for a date range."""
    sources = published_sources(warehouse)
    rebuilds.backfill(warehouse, sources, options.start, options.end, options.strict)


def _catch_up(warehouse: Warehouse, options: Namespace) -> None:
    """Rebuild the fact table and mart together for dates whose sales have changed."""
    rebuilds.catch_up(warehouse, published_sources(warehouse), options.strict)


def _update_names(warehouse: Warehouse, options: Namespace) -> None:
    """Propagate current names from the dimensions to the fact table and mart."""
    propagate_names(warehouse)


def _erase(warehouse: Warehouse, options: Namespace) -> int:
    """Erase long-inactive customers and print the old folders that still need to be deleted."""
    remaining_locations = erase_inactive(warehouse, options.limit)
    for location in remaining_locations:
        print(location)
    return len(remaining_locations)


def _refresh(warehouse: Warehouse, options: Namespace) -> None:
    """Run all loads through to the mart and reports; reuse --run-at to resume an interrupted run."""
    refresh_all(
        _get_input_source(warehouse, options),
        warehouse,
        _get_load_window(options),
        options.strict,
    )


def _audit(warehouse: Warehouse, options: Namespace) -> int:
    """Show dates on which the fact table or mart does not reconcile with the stored sales."""
    layers = map(warehouse.read, (FACT_SALES, MART_SALES_DAILY))
    totals_df = control_totals(published_sources(warehouse).sales(), *layers)
    mismatches_df = materialize(totals_df.filter("not (fact_agrees and mart_agrees)"))
    if count := mismatches_df.count():
        mismatches_df.orderBy("order_date", "transaction_type").show(count)
    return count


def _compact(warehouse: Warehouse, options: Namespace) -> None:
    """Compact a table into a small number of files per partition."""
    compact(warehouse.table(_TABLES_BY_NAME[options.table]), options.file_bytes)


def _export(warehouse: Warehouse, options: Namespace) -> None:
    """Export web orders as JSON and store sales as CSV, and print the output paths."""
    export_channels(warehouse)
    for spec in (JSON_EXPORT, CSV_EXPORT):
        print(*warehouse.table(spec).version().locations())


def _deliver(warehouse: Warehouse, options: Namespace) -> None:
    """Copy the dimensions, fact table and mart to the database configured for the session."""
    tables = {spec: warehouse.read(spec) for spec in DERIVED_TABLES}
    deliver(Database.of_session(warehouse.spark), tables).show()


def _release_parked(warehouse: Warehouse, options: Namespace) -> None:
    """Move sales parked by the fact stream into the fact table once their dimension keys exist."""
    inputs = Inputs(warehouse.spark, options.histories)
    released_count = reprocess_parked_sales(
        warehouse, inputs.customers("name"), inputs.products("product_name")
    )
    _log.info("%d sales released", released_count)


def _show(warehouse: Warehouse, options: Namespace) -> None:
    """Show or save any warehouse table, such as a load's data quality findings."""
    _show_or_save(warehouse.read_by_name(options.table, options.version), options)


def _query(spark: SparkSession, options: Namespace) -> None:
    query = discover_queries()[options.name]
    if options.output and "output" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{options.name} writes no tables; use --save to keep its result"
        )
    query_kwargs = {"output": options.output} if options.output else {}
    _show_or_save(query(spark, options.folder, **query_kwargs), options)


def _show_or_save(df: DataFrame, options: Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(options.rows, truncate=40)


def _build_parent_parsers() -> tuple[ArgumentParser, ...]:
    """Build parent parsers for the options shared by several commands."""
    parsers = tuple(ArgumentParser(add_help=False) for _ in range(6))
    feed, source, run_at, window, strict, result = parsers
    feed.add_argument("feed", choices=_FEEDS_BY_NAME)
    source_group = source.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--files", metavar="FOLDER", help="delivered JSON and CSV files"
    )
    source_group.add_argument(
        "--tables", metavar="FOLDER", help="deliveries as Parquet tables"
    )
    time_kwargs = {"type": datetime.fromisoformat, "metavar": "TIME"}
    run_at.add_argument(
        "--run-at", help="ISO time on the shop's clock; default: now", **time_kwargs
    )
    window.add_argument(
        "--start", help="default: 24 hours before the run time", **time_kwargs
    )
    window.add_argument("--end", help="included; default: the run time", **time_kwargs)
    strict.add_argument(
        "--strict", action="store_true", help="publish nothing on any finding"
    )
    result.add_argument("--rows", type=int, default=20, help="how many rows to show")
    result.add_argument(
        "--save", metavar="FOLDER", help="write all rows there as Parquet"
    )
    return parsers


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillmart", description="A retail sales mart on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    feed, source, run_at, window, strict, result = _build_parent_parsers()

    def add_job(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        warehouse_parser = ArgumentParser(add_help=False)
        warehouse_parser.add_argument(
            "warehouse", help="the folder that holds the tables"
        )
        command = commands.add_parser(
            name, help=handler.__doc__, parents=[warehouse_parser, *parents]
        )
        command.set_defaults(job=handler)
        return command

    setup = add_job("setup", _setup, strict)
    setup.add_argument(
        "--adopt", metavar="FOLDER", help="tables to audit and start from"
    )
    add_job("refresh", _refresh, source, run_at, window, strict)
    add_job("load-sales", _load_sales, feed, source, run_at, window)
    add_job("load-records", _load_records, source, run_at)
    add_job("correct-sales", _correct_sales, feed, source, run_at)
    add_job("load-customers", _load_customers, source, strict)
    add_job("load-products", _load_products, strict).add_argument(
        "--edits", metavar="FOLDER"
    )
    add_job("load-fact", _load_fact, strict)
    add_job("load-mart", _load_mart, strict)
    for suffix, handler in (
        ("", _backfill),
        ("-fact", _backfill_fact),
        ("-mart", _backfill_mart),
    ):
        backfill = add_job(f"backfill{suffix}", handler, strict)
        backfill.add_argument("start", type=date.fromisoformat)
        backfill.add_argument("end", type=date.fromisoformat)
    add_job("catch-up", _catch_up, strict)
    add_job("update-mart", _update_mart, strict)
    add_job("update-names", _update_names)
    add_job("erase", _erase).add_argument("limit", type=datetime.fromisoformat)
    add_job("audit", _audit)
    compaction = add_job("compact", _compact)
    compaction.add_argument("table", choices=_TABLES_BY_NAME)
    compaction.add_argument("--file-bytes", type=int, default=TARGET_FILE_BYTES)
    add_job("export", _export)
    add_job("deliver", _deliver)
    add_job("release-parked", _release_parked).add_argument(
        "histories", help="their folder"
    )
    show = add_job("show", _show, result)
    show.add_argument("table")
    show.add_argument("--version", type=int, help="default: the newest")

    commands.add_parser("list", help="List the named queries.")
    query = commands.add_parser(
        "query", help="Show or save a query's result.", parents=[result]
    )
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument(
        "folder", help="input tables, or a warehouse for a query that only reads"
    )
    query.add_argument(
        "--output", metavar="WAREHOUSE", help="where a query that writes does so"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 on rejected input, a rejected load or a failed audit."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    _log.setLevel(logging.INFO)
    if options.command == "list":
        for name, function in discover_queries().items():
            print(f"{name:30}{function.__doc__.splitlines()[0]}")
        return 0
    spark = SparkSession.getActiveSession() or build_session()
    if options.command == "query":
        _query(spark, options)
        return 0
    try:
        issue_count = options.job(Warehouse(spark, options.warehouse), options)
    except PublishRefused as error:
        _log.error("%s", error)
        return 1
    return 1 if issue_count else 0
