"""Reader for a directory of input tables, each a file or directory named `<table>.parquet`.

A warehouse can also be read as the input directory, so every report, check and model can run on
the tables published by the loads.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillmart.operators.history import current_versions
from tillmart.operators.sales import FactSources, union_channels
from tillmart.schemas import (
    CUSTOMER_HISTORY,
    OFFLINE_LINES,
    OFFLINE_SALES,
    ONLINE_FILES,
    ONLINE_SALES,
    OPEN_PARTITION,
    PRODUCT_HISTORY,
    TableSpec,
)
from tillmart.storage.files import Folder
from tillmart.storage.warehouse import Warehouse

# Repartitioned on read: parsing costs far more than a shuffle, and a single file may not split.
_RAW_FEED_TABLES = (ONLINE_FILES, OFFLINE_LINES)

# Approximate micro-batch size when a stream processes a backlog. Batches contain whole files.
BATCH_BYTES = 16 * 1024**3


@dataclass(frozen=True)
class Inputs:
    """Reads input tables using their declared schemas, without schema inference."""

    spark: SparkSession
    folder: str

    def path(self, spec: TableSpec) -> str:
        return f"{self.folder}/{spec.name}.parquet"

    def has(self, spec: TableSpec) -> bool:
        return Folder(self.spark, self.folder).has(f"{spec.name}.parquet")

    def read(self, spec: TableSpec, partitions: Collection | None = None) -> DataFrame:
        """Read a table. Pruning to `partitions` applies only to warehouse tables."""
        version = Warehouse(self.spark, self.folder).table(spec).version()
        if version.number:
            return version.read(partitions)
        df = self.spark.read.schema(spec.schema).parquet(self.path(spec))
        return (
            self._spread(df)
            if spec in _RAW_FEED_TABLES and len(df.inputFiles()) == 1
            else df
        )

    def stream(
        self, spec: TableSpec, batch_bytes: int | None = BATCH_BYTES
    ) -> DataFrame:
        """Stream a table's existing and newly arriving files, oldest first."""
        # By default Spark ignores files more than a week older than the latest file it has seen.
        reader = self.spark.readStream.schema(spec.schema).option(
            "maxFileAge", "36500d"
        )
        if batch_bytes:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        # A glob pattern lets the path match either a single file or a directory.
        df = reader.parquet(f"{self.folder}/{{{spec.name}.parquet}}")
        return self._spread(df) if spec in _RAW_FEED_TABLES else df

    def sales(self) -> DataFrame:
        return union_channels(self.read(ONLINE_SALES), self.read(OFFLINE_SALES))

    def sales_stream(self, batch_bytes: int | None = BATCH_BYTES) -> DataFrame:
        return union_channels(
            self.stream(ONLINE_SALES, batch_bytes),
            self.stream(OFFLINE_SALES, batch_bytes),
        )

    def customers(self, *cols: str) -> DataFrame:
        return current_versions(
            self.read(CUSTOMER_HISTORY, OPEN_PARTITION), "customer_id", *cols
        )

    def products(self, *cols: str) -> DataFrame:
        return current_versions(
            self.read(PRODUCT_HISTORY, OPEN_PARTITION), "product_id", *cols
        )

    def fact_sources(self) -> FactSources:
        return FactSources(
            partial(self.read, ONLINE_SALES),
            partial(self.read, OFFLINE_SALES),
            self.customers("name"),
            self.products("product_name"),
        )

    def adopt_into(self, root: str | None, *specs: TableSpec) -> Warehouse:
        """Return the warehouse at `root`, seeding any missing tables in `specs` from the inputs."""
        warehouse = Warehouse.at(self.spark, root)
        for spec in specs:
            warehouse.table(spec).create(adopt=self.path(spec))
        return warehouse

    def _spread(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.spark.sparkContext.defaultParallelism)
