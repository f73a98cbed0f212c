"""Sales feed loads with file-level validation, record-level quarantine, or upserts."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions.clock import LoadWindow, to_business_time
from tillmart.operators.joins import lookup_join, prefilter_for_batch
from tillmart.operators.rows import first_per_key, union_all
from tillmart.plans.outcome import LoadResult, log_findings
from tillmart.schemas import TableSpec
from tillmart.session import materialize, materialize_as_files, run_concurrently
from tillmart.sources.feeds import Feed
from tillmart.sources.violations import VIOLATIONS_SCHEMA
from tillmart.storage.merge import append_new
from tillmart.storage.warehouse import Warehouse

REJECTED_FILES = TableSpec(
    "rejected_files",
    """feed string, file_id bigint, window_start timestamp, window_end timestamp,
    record_no bigint, field string, rule string, bad_value string""",
    key=("feed", "file_id", "window_start", "window_end"),
)

# In these tables, an unparseable JSON file is stored as a single record with record_no 0.
_LINEAGE_COLUMNS = ("feed", "file_id", "record_no")

QUARANTINE = TableSpec(
    "quarantined_records",
    f"""feed string, file_id bigint, record_no bigint, received_at timestamp, raw_text string,
    violations {VIOLATIONS_SCHEMA}""",
    key=_LINEAGE_COLUMNS,
    sparse=True,
)

RECORD_LEDGER = TableSpec(
    "record_ledger",
    "feed string, file_id bigint, record_no bigint, sale_id string, status string",
    key=_LINEAGE_COLUMNS,
)

FILE_COUNTS = TableSpec(
    "record_counts",
    "feed string, file_id bigint, status string, record_count bigint",
    key=("feed", "file_id", "status"),
)


def load_sales(
    warehouse: Warehouse, feed: Feed, deliveries: DataFrame, window: LoadWindow
) -> LoadResult:
    """Append new sales in the load window from valid files, with the run time as `created_at`.

    A file with any violation in `feed.offences` is rejected entirely and logged with its first
    violation. Records are deduplicated by sale id, keeping the first one sent.
    """
    records = feed.records(deliveries).filter(
        feed.in_window(window) | F.isnull(feed.time_field)
    )
    accepted, rejected = validate_files(feed, records, feed.offences(window))
    start, end = window.bounds()
    rejected = rejected.withColumns(
        {"window_start": F.lit(start), "window_end": F.lit(end)}
    )
    append_new(warehouse.table(REJECTED_FILES).version(), rejected)

    table = warehouse.table(feed.sales)
    append_new(
        table.version(),
        feed.first_sent(accepted).withColumn("created_at", window.stamp()),
    )
    return LoadResult(
        table.version(), log_findings(warehouse, REJECTED_FILES, rejected)
    )


def validate_files(
    feed: Feed, records: DataFrame, violations: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the records from valid files and the first violation of each rejected file."""
    validated = materialize(
        records.withColumn("offence", F.get(violations, 0)).drop(
            "violations", "raw_text"
        )
    )
    invalid = validated.filter(F.isnotnull("offence")).select(
        "file_id", "record_no", "offence.*"
    )
    rejected = materialize_as_files(first_per_key(invalid, ["file_id"], ["record_no"]))
    accepted = lookup_join(
        validated, rejected.select("file_id"), ["file_id"], "left_anti"
    )
    return accepted, rejected.withColumn("feed", F.lit(feed.name))


def parse_once(feed: Feed, deliveries: DataFrame) -> DataFrame:
    """Parse, deduplicate and materialize records for reuse. Only invalid ones keep `raw_text`."""
    records = feed.records(deliveries).withColumns(
        {
            "feed": F.lit(feed.name),
            "record_no": F.coalesce("record_no", F.lit(0)).cast("bigint"),
            "raw_text": F.when(~F.col("well_formed"), F.col("raw_text")),
        }
    )
    return materialize(feed.without_copies(records))


def faulty_records(records: DataFrame) -> DataFrame:
    """Return the invalid records from `parse_once`, projected to the quarantine schema."""
    return records.filter(~F.col("well_formed")).select(QUARANTINE.schema.names)


def load_with_quarantine(
    warehouse: Warehouse, deliveries: Mapping[Feed, DataFrame], run_at: datetime
) -> DataFrame:
    """Append new valid sales, quarantine invalid records, and return the full record ledger.

    The ledger is committed before the sales, so rerunning an interrupted load completes it while
    preserving the status each record was first assigned.
    """
    records = dict(
        zip(
            deliveries,
            run_concurrently(
                warehouse.spark,
                *(partial(parse_once, *item) for item in deliveries.items()),
            ),
        )
    )
    statuses = (
        _classify_records(feed, df, warehouse.read(feed.sales))
        for feed, df in records.items()
    )
    append_new(warehouse.table(RECORD_LEDGER).version(), union_all(*statuses))
    ledger = warehouse.read(RECORD_LEDGER)

    created_at = F.lit(to_business_time(run_at))
    inserts = {QUARANTINE: union_all(*map(faulty_records, records.values()))}
    for feed, df in records.items():
        inserts[feed.sales] = feed.first_sent(df).withColumn("created_at", created_at)
    counts = ledger.groupBy(*FILE_COUNTS.key).agg(F.count("*").alias("record_count"))
    run_concurrently(
        warehouse.spark,
        partial(warehouse.write, FILE_COUNTS, counts),
        *(
            partial(append_new, warehouse.table(spec).version(), df)
            for spec, df in inserts.items()
        ),
    )
    return ledger


def _classify_records(feed: Feed, records: DataFrame, existing: DataFrame) -> DataFrame:
    sale_id = feed.sale_id
    arrival = F.struct(*feed.arrival)
    valid_records = records.filter("well_formed")
    existing = prefilter_for_batch(valid_records, existing, [sale_id])
    first_arrivals = (
        valid_records.groupBy(sale_id)
        .agg(F.min(arrival).alias("first_arrival"))
        .join(existing.select(sale_id, F.lit(True).alias("is_stored")), sale_id, "left")
    )
    status = (
        F.when(F.col("is_stored"), "stored")
        .when(arrival > F.col("first_arrival"), "repeat")
        .otherwise("loaded")
    )
    return union_all(
        lookup_join(valid_records, first_arrivals, [sale_id]).select(
            *_LINEAGE_COLUMNS, F.col(sale_id).alias("sale_id"), status.alias("status")
        ),
        faulty_records(records).select(
            *_LINEAGE_COLUMNS, F.lit("quarantined").alias("status")
        ),
    )


def merge_corrections(
    warehouse: Warehouse, feed: Feed, deliveries: DataFrame, run_at: datetime
) -> DataFrame:
    """Upsert the latest valid record for each sale in a single commit.

    Only monthly partitions with added, removed or changed rows are rewritten. Returns the table
    with an `action` column: 'inserted', 'updated' or 'kept'.
    """
    records = parse_once(feed, deliveries)
    append_new(warehouse.table(QUARANTINE).version(), faulty_records(records))

    spec = feed.sales
    sale_id = feed.sale_id
    values = F.struct(*feed.fields)
    version = warehouse.table(spec).version()
    candidates = prefilter_for_batch(
        records.filter("well_formed"), version.read(), [sale_id]
    )
    existing = candidates.select(sale_id, values.alias("stored"), "created_at")
    is_new = F.isnull("stored")
    changes = materialize(
        feed.last_sent(records)
        .join(existing, sale_id, "left")
        .filter(~values.eqNullSafe(F.col("stored")))
        .select(
            *feed.fields,
            F.when(is_new, to_business_time(run_at))
            .otherwise(existing.created_at)
            .alias("created_at"),
            F.when(is_new, "inserted").otherwise("updated").alias("action"),
            "stored",
        )
    )
    upserts = changes.select(spec.schema.names)
    replaced = changes.filter(~is_new).select("stored.*")
    if partitions := version.table.partitions_of(union_all(upserts, replaced)):
        unchanged = version.read(partitions).join(changes, sale_id, "left_anti")
        version = version.replace_partitions(unchanged.unionByName(upserts), partitions)
    actions = changes.select(sale_id, "action")
    return version.read().join(actions, sale_id, "left").fillna({"action": "kept"})
