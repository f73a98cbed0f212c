"""Versioned, file-based tables with atomic commits.

Spark writes each load to its own folder, `data/load=<id>/`. Readers use the latest commit log
entry under `versions/`, which lists the table's data folders; adding that entry is the commit.
An interrupted load is therefore never visible, and because nothing is overwritten, earlier
versions stay readable until a commit expires them.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillmart.schemas import TableSpec
from tillmart.session import fallback_settings, small_tasks
from tillmart.storage.files import Folder

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_READABLE_FROM = "readable_from"

# Spark's default timestamp encoding has no statistics, which prevents data skipping on time.
_TIMESTAMP_STATS_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

_ZSTD_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}

# File open overhead dominates a small load spanning many dates, so it should still use every core.
_MAX_PARALLELISM_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}


class CommitConflict(RuntimeError):
    """Another job committed to the table after this job read it."""


@dataclass(frozen=True)
class StagedWrite:
    """The folders and row count of an uncommitted load."""

    folders: Sequence[str]
    row_count: int


def _format_partition_value(value: object) -> str:
    """Format a typed or string partition value as it appears in a folder name."""
    return _NULL_PARTITION if value is None else str(value).lower()


def _parse_partition_values(values: Collection[str]) -> list[str | None]:
    return [None if value == _NULL_PARTITION else value for value in values]


class Table:
    """A table at `path` with the schema and layout defined by `spec`."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec
        self.log = Folder(spark, f"{path}/versions")
        # Data folders are immutable, so readers can reuse the file listing from a load's audit.
        self._scan = lru_cache(maxsize=1)(self._list_and_scan)
        self._own_folders: set[str] = set()

    def version_numbers(self) -> list[int]:
        """Return the numbers of all readable versions."""
        latest = self.version()
        return list(range(latest.notes.get(_READABLE_FROM, 1), latest.number + 1))

    def version(self, number: int | None = None) -> TableVersion:
        """Return a committed version, by default the latest. Version 0 precedes any commit."""
        if number is None:
            number = self._newest_number()
        elif 0 < number < self.version().notes.get(_READABLE_FROM, 1):
            raise LookupError(f"version {number} of {self.path} has been retired")
        if number == 0:
            return TableVersion(self)
        entry = self.log.read_entry(str(number))
        manifest = (entry["folders"], entry["adopted"], entry.get("superseded", ()))
        return TableVersion(self, number, *manifest, entry["notes"])

    def read(self) -> DataFrame:
        return self.version().read()

    def create(self, adopt: str | None = None) -> Table:
        """Create the table if it does not exist, either empty or from external files at `adopt`.

        External files are read in place and never written to. They must not change afterwards.
        """
        if not self._newest_number():
            TableVersion(
                self, adopted=adopt and Folder(self.spark, adopt).full_path()
            ).commit([])
        return self

    def stage(
        self, rows: DataFrame, rows_per_file: int | None = None, gathered: bool = False
    ) -> StagedWrite:
        """Write `rows` to an uncommitted load folder, counting them during the write.

        Rows are rebalanced by partition, and adaptive query execution splits skewed partitions
        across tasks. Setting `gathered` or `rows_per_file` indicates that the caller has already
        repartitioned the rows.
        """
        spec = self.spec
        load_folder = f"load={uuid.uuid4()}"
        rows = spec.conform(rows)
        if spec.partition_by:
            rows = rows.withColumn(spec.partition_by, spec.partition())
            if not (rows_per_file or gathered):
                rows = rows.hint("rebalance", spec.partition_by)
        elif spec.sparse and not gathered:
            rows = rows.hint("rebalance")
        observation = Observation()
        rows = rows.observe(observation, F.count("*").alias("rows"))
        if spec.sort_by:
            rows = rows.sortWithinPartitions(spec.partition_by, *spec.sort_by)
        writer = rows.write.format(spec.file_format).options(**spec.file_options)
        if rows_per_file:
            writer = writer.option("maxRecordsPerFile", rows_per_file)
        settings = (
            _TIMESTAMP_STATS_SETTINGS
            | _ZSTD_COMPRESSION_CONF
            | (_MAX_PARALLELISM_CONF if spec.partition_by else {})
        )
        with fallback_settings(rows.sparkSession, settings), small_tasks(
            rows.sparkSession
        ):
            writer.save(self.location(load_folder), partitionBy=spec.partition_by)
        folders = self._folders_in(load_folder)
        self._own_folders.update(folders)
        return StagedWrite(folders, observation.get["rows"])

    def discard_unused(self) -> list[str]:
        """Delete the folders staged by this instance that no readable version references.

        Return the paths of any other unreferenced folders, which are left in place.
        """
        used = {
            name
            for number in self.version_numbers()
            for name in self.version(number).folders
        }
        data_folder = Folder(self.spark, self.location(""))
        for folder in self._own_folders - used:
            data_folder.remove(folder)
        remaining = (
            folder for load in data_folder.names() for folder in self._folders_in(load)
        )
        return [self.location(folder) for folder in remaining if folder not in used]

    def scan(self, folders: Collection[str]) -> DataFrame:
        """Read the given folders, committed or not, in a single file scan."""
        return self._scan(tuple(sorted(folders)))

    def location(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"

    def partitions_of(self, rows: DataFrame) -> list[str | None]:
        """Return the distinct partition values in `rows`: at most one per calendar day or bucket.

        Values are returned as strings because Spark supports dates outside Python's range.
        """
        values = rows.select(self.spec.partition().cast("string")).distinct()
        return [value for (value,) in values.collect()]

    def _folders_in(self, load: str) -> list[str]:
        if not self.spec.partition_by:
            return [load]
        return [
            f"{load}/{name}" for name in Folder(self.spark, self.location(load)).names()
        ]

    def _newest_number(self) -> int:
        """Find the latest version number by exponential search.

        Version numbers are contiguous, so this avoids listing a streaming table's many versions.
        """

        def is_missing(number: int) -> bool:
            return not self.log.has(str(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _list_and_scan(self, folders: Sequence[str]) -> DataFrame:
        spec = self.spec
        if not folders:
            nulls = (
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in spec.schema
            )
            return self.spark.range(0).select(*nulls).limit(0)
        reader = self.spark.read.format(spec.file_format).options(**spec.file_options)
        if spec.partition_by in spec.schema.names:
            reader = reader.option("basePath", self.location(""))
        else:
            reader = reader.option("recursiveFileLookup", True)
        # Cap the listing parallelism; by default Spark starts one task per folder.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        with fallback_settings(
            self.spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism},
        ):
            rows = reader.load(
                [self.location(name) for name in folders], schema=spec.schema
            )
        return rows.select(spec.schema.names)


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot as of one commit. Writing from a stale version raises `CommitConflict`.

    It consists of `folders` plus any external files at `adopted`, excluding the external
    partitions listed in `superseded`. `notes` holds job progress metadata, which is committed
    atomically with the data and carried forward to later versions.
    """

    table: Table
    number: int = 0
    folders: Sequence[str] = ()
    adopted: str | None = None
    superseded: Sequence[str] = ()
    notes: Mapping[str, object] = field(default_factory=dict)
    known_count: int | None = None

    @property
    def has_files(self) -> bool:
        return bool(self.folders or self.adopted)

    def locations(self) -> list[str]:
        """Return the data paths referenced by this version."""
        paths = [self.table.location(folder) for folder in self.folders]
        return [self.adopted, *paths] if self.adopted else paths

    def loaded_bytes(self) -> int:
        """Return the size of all fully or partly referenced loads, excluding external files."""
        load_paths = {
            self.table.location(folder.split("/")[0]) for folder in self.folders
        }
        return sum(
            Folder(self.table.spark, path).size_in_bytes() for path in load_paths
        )

    def count(self) -> int:
        """Return the row count, reusing the count from a full overwrite when available."""
        return self.read().count() if self.known_count is None else self.known_count

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read all rows, or only the given partitions, pruning other folders before listing."""
        rows = self.table.scan(
            self.folders if partitions is None else self._folders_of(partitions)
        )
        return (
            rows.unionByName(self._adopted_rows(partitions)) if self.adopted else rows
        )

    def read_marking_changes(self, since: TableVersion, flag_column: str) -> DataFrame:
        """Read all rows, setting `flag_column` to true for those written after version `since`."""
        new_folders = set(self.folders) - set(since.folders)
        unchanged_rows = replace(
            self, folders=sorted(set(self.folders) - new_folders)
        ).read()
        return unchanged_rows.withColumn(flag_column, F.lit(False)).unionByName(
            self.table.scan(new_folders).withColumn(flag_column, F.lit(True))
        )

    def read_beyond(self, other: TableVersion) -> DataFrame:
        """Read the rows in files referenced by this version but not by `other`."""
        diff = replace(self, folders=sorted(set(self.folders) - set(other.folders)))
        if self.adopted != other.adopted:
            return diff.read()
        rows = self.table.scan(diff.folders)
        if superseded_in_other := set(other.superseded) - set(self.superseded):
            return rows.unionByName(
                self._adopted_rows(_parse_partition_values(superseded_in_other))
            )
        return rows

    def draft(
        self,
        rows: DataFrame,
        partitions: Collection | None = None,
        rows_per_file: int | None = None,
        gathered: bool = False,
    ) -> TableVersion:
        """Stage a version that clears the given partitions (all by default) and adds `rows`.

        The draft can be read and audited, but is not visible to other readers until published.
        """
        staged = self.table.stage(rows, rows_per_file, gathered)
        if partitions is None:
            staged_fields = {"folders": staged.folders, "known_count": staged.row_count}
            return TableVersion(
                self.table, self.number, notes=self.notes, **staged_fields
            )
        retained_folders = sorted(set(self.folders) - set(self._folders_of(partitions)))
        superseded = (
            sorted({*self.superseded, *map(_format_partition_value, partitions)})
            if self.adopted
            else ()
        )
        folders = [*retained_folders, *staged.folders]
        return replace(self, folders=folders, superseded=superseded, known_count=None)

    def publish(self, **notes) -> TableVersion:
        """Commit a draft."""
        return replace(self.commit(self.folders, **notes), known_count=self.known_count)

    def publish_alone(self, **notes) -> TableVersion:
        """Commit a draft and expire all earlier versions."""
        return self.publish(**{_READABLE_FROM: self.number + 1}, **notes)

    def append(self, rows: DataFrame, **notes) -> TableVersion:
        return self.commit([*self.folders, *self.table.stage(rows).folders], **notes)

    def replace(self, rows: DataFrame, **notes) -> TableVersion:
        return self.draft(rows).publish(**notes)

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection, **notes
    ) -> TableVersion:
        """Clear the given partitions and add `rows`. Other partitions keep their files."""
        return self.draft(rows, partitions).publish(**notes)

    def commit(self, folders: Sequence[str], **notes) -> TableVersion:
        """Commit a version that references the given folders and any external files."""
        number = self.number + 1
        entry = {
            "folders": folders,
            "adopted": self.adopted,
            "superseded": self.superseded,
            "notes": {**self.notes, **notes},
        }
        layout = self.table.spec.layout()
        if not self.table.log.claim_entry(str(number), {"layout": layout, **entry}):
            raise CommitConflict(
                f"{self.table.path} has changed since version {self.number}"
            )
        return TableVersion(self.table, number, **entry)

    def _folders_of(self, partitions: Collection) -> list[str]:
        partition_values = set(map(_format_partition_value, partitions))
        return [
            folder
            for folder in self.folders
            if folder.rsplit("=", 1)[1] in partition_values
        ]

    def _adopted_rows(self, partitions: Collection | None) -> DataFrame:
        spec = self.table.spec
        rows = self.table.spark.read.schema(spec.schema).parquet(self.adopted)
        rows = rows.select(spec.schema.names)

        def is_in_partitions(values: Collection) -> Column:
            (_, dtype), *_ = rows.select(spec.partition()).dtypes
            literals = [
                F.lit(_format_partition_value(value)).cast(dtype)
                for value in values
                if value is not None
            ]
            is_match = spec.partition().isNotNull() & spec.partition().isin(literals)
            return is_match | spec.partition().isNull() if None in values else is_match

        if self.superseded:
            rows = rows.filter(
                ~is_in_partitions(_parse_partition_values(self.superseded))
            )
        return rows if partitions is None else rows.filter(is_in_partitions(partitions))
