"""Access to the mart's tables under a warehouse root folder."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tillmart.schemas import STORED_TABLES, TableSpec
from tillmart.session import scratch_path
from tillmart.storage.files import Folder
from tillmart.storage.table import Table


@dataclass(frozen=True)
class Warehouse:
    """Tables under one root, each in a folder named after its spec."""

    spark: SparkSession
    root: str
    _tables: dict[TableSpec, Table] = field(
        default_factory=dict, repr=False, compare=False
    )

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Return the warehouse at `root`, defaulting to a new one in shared scratch storage."""
        return cls(spark, root or scratch_path(spark, "warehouse"))

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def table(self, spec: TableSpec) -> Table:
        if spec not in self._tables:
            self._tables[spec] = Table(self.spark, self.path(spec.name), spec)
        return self._tables[spec]

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def read_by_name(self, name: str, version: int | None = None) -> DataFrame:
        """Read a version of any table, by default the latest, using its commit log metadata."""
        log = Folder(self.spark, self.path(name, "versions"))
        if not log.has(str(version or 1)):
            raise LookupError(f"{self.path(name)} has no version {version or 1}")
        logged_spec = TableSpec(name, **log.read_entry(str(version or 1))["layout"])
        # Prefer the declared spec: only it has the partition expression needed for external files.
        spec = next((spec for spec in STORED_TABLES if spec.name == name), logged_spec)
        return Table(self.spark, self.path(name), spec).version(version).read()

    def write(self, spec: TableSpec, rows: DataFrame) -> DataFrame:
        """Atomically overwrite a table and read back the committed rows."""
        return self.table(spec).version().replace(rows).read()
