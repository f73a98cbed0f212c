"""Reader for the landing directory used by the web shop, the stores and the customer system.

Files are discovered recursively by name pattern and read with the schemas of the raw tables
`online_files`, `offline_lines` and `customer_snapshots`. A file registry in the warehouse assigns
IDs in arrival order, so each `file_id` is stable across runs. An overwritten file is treated as
a new file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmart.operators.joins import lookup_join
from tillmart.operators.ordered import GroupOrder
from tillmart.schemas import CUSTOMER_SNAPSHOTS, OFFLINE_LINES, ONLINE_FILES, TableSpec
from tillmart.session import materialize
from tillmart.sources.csv_lines import parse_csv_lines
from tillmart.sources.customer_exports import EXPORT_FIELDS
from tillmart.storage.warehouse import Warehouse

FILE_PATTERNS = {
    ONLINE_FILES: "online_sales*.json",
    OFFLINE_LINES: "offline_sales*.csv",
    CUSTOMER_SNAPSHOTS: "customers*.csv",
}

# line_id = file_id * LINE_IDS_PER_FILE + line number, e.g. 30000000017 is line 17 of file 3.
LINE_IDS_PER_FILE = 10**10

_FILE_COLUMNS = ["path", "received_at"]


def file_registry_spec(raw_spec: TableSpec) -> TableSpec:
    """Return the spec of the registry that maps each `file_id` in a raw table to its path."""
    columns = "file_id bigint, path string, received_at timestamp"
    return TableSpec(f"{raw_spec.name}_register", columns, key=("file_id",))


@dataclass(frozen=True)
class DropFolder:
    """Reads the source files under `folder`, registering new ones in `warehouse`."""

    warehouse: Warehouse
    folder: str

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the source files for `spec` as rows of that raw table."""
        readers = {
            ONLINE_FILES: self._json_documents,
            OFFLINE_LINES: self._csv_lines,
            CUSTOMER_SNAPSHOTS: self._customer_exports,
        }
        return readers[spec](spec).select(spec.schema.names)

    def _json_documents(self, spec: TableSpec) -> DataFrame:
        files = self._scan(spec, "binaryFile")
        body = F.try_validate_utf8(F.col("content").cast("string"))
        return files.join(self._register(spec, files), _FILE_COLUMNS).withColumn(
            "body", body
        )

    def _csv_lines(self, spec: TableSpec) -> DataFrame:
        """Read CSV data lines, each with a `line_id` and its file's header.

        Large files are split into blocks and read in parallel. Line offsets come from per-block
        row counts, which avoids sorting a file or reading it in a single task.
        """
        lines = materialize(
            self._scan(spec, "text").select(
                *_FILE_COLUMNS,
                F.col("_metadata.file_block_start").alias("block"),
                F.monotonically_increasing_id().alias("position"),
                F.col("value").alias("line_text"),
            )
        )
        block_window = Window.partitionBy("path").orderBy("block")
        blocks = materialize(
            lines.groupBy(*_FILE_COLUMNS, "block")
            .agg(
                F.count("*").alias("size"),
                F.max("position").alias("last_position"),
                F.min_by("line_text", "position").alias("first_line"),
            )
            .withColumn(
                "shift", F.sum("size").over(block_window) - F.col("last_position")
            )
            .withColumn("header_text", F.first("first_line").over(block_window))
        )
        line_no = F.col("position") + F.col("shift")
        return (
            lookup_join(
                lines,
                blocks.join(self._register(spec, blocks), _FILE_COLUMNS),
                [*_FILE_COLUMNS, "block"],
            )
            .filter(line_no > 1)
            .withColumn("line_id", F.col("file_id") * LINE_IDS_PER_FILE + line_no)
        )

    def _customer_exports(self, spec: TableSpec) -> DataFrame:
        """Read customer snapshots, using the file modification time as `snapshot_at`.

        An unparseable line produces a row with null customer fields.
        """
        return parse_csv_lines(self._csv_lines(spec), EXPORT_FIELDS).select(
            F.col("line_id").alias("row_id"),
            F.col("received_at").alias("snapshot_at"),
            "cells.*",
        )

    def _scan(self, spec: TableSpec, file_format: str) -> DataFrame:
        df = self.warehouse.spark.read.load(
            self.folder,
            file_format,
            pathGlobFilter=FILE_PATTERNS[spec],
            recursiveFileLookup=True,
        )
        metadata = F.col("_metadata")
        return df.withColumns(
            {"path": metadata.file_path, "received_at": metadata.file_modification_time}
        )

    def _register(self, spec: TableSpec, files: DataFrame) -> DataFrame:
        """Assign sequential IDs to unregistered `files` and return the full registry."""
        version = self.warehouse.table(file_registry_spec(spec)).version()
        registry = version.read()
        new_files = materialize(
            files.select(_FILE_COLUMNS)
            .distinct()
            .join(registry, _FILE_COLUMNS, "left_anti")
        )
        if new_files.isEmpty():
            return registry
        arrival_order = GroupOrder.of(new_files, [], ["received_at", "path"])
        numbered_files = arrival_order.with_totals_before(new_files, earlier=F.lit(1))
        file_id = F.col("earlier") + registry.count() + 1
        return version.append(numbered_files.withColumn("file_id", file_id)).read()
