"""Write streams to warehouse tables with exactly-once semantics.

On restart, Spark replays any batch that was in progress. To keep writes idempotent, each table
records the job's last applied batch ID in the same commit as the data and skips replayed batches.

No job sets a watermark, because late-arriving sales must never be dropped. Jobs persist their
state in tables to avoid unbounded executor state.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillmart.plans.compaction import merge_small_folders
from tillmart.schemas import TableSpec
from tillmart.storage.merge import append_new, merge_partitions
from tillmart.storage.table import CommitConflict, TableVersion
from tillmart.storage.warehouse import Warehouse


@dataclass(frozen=True)
class MicroBatch:
    """The rows from one trigger, with helpers for idempotent table writes."""

    warehouse: Warehouse
    job: str
    number: int
    rows: DataFrame

    def change(self, spec: TableSpec, write_fn: Callable, *args) -> None:
        """Call `write_fn(version, *args, **metadata)` unless the table already has this batch.

        On a commit conflict with another job, such as a compaction, retry on the latest version.
        """
        table = self.warehouse.table(spec)
        last_batch_key = f"last_batch_of_{self.job}"
        while (version := table.version()).notes.get(last_batch_key, -1) < self.number:
            with suppress(CommitConflict):
                write_fn(
                    merge_small_folders(version), *args, **{last_batch_key: self.number}
                )
                return

    def append(self, spec: TableSpec, rows: DataFrame) -> None:
        self.change(spec, TableVersion.append, rows)

    def append_new(self, spec: TableSpec, rows: DataFrame) -> None:
        self.change(spec, append_new, rows)

    def fold(
        self,
        spec: TableSpec,
        rows: DataFrame,
        reduce_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge uniquely keyed `rows` into the affected partitions, reducing to one row per key."""
        self.change(
            spec,
            merge_partitions,
            rows,
            lambda old, new: reduce_fn(old.unionByName(new)),
        )


@dataclass(frozen=True)
class StreamJob:
    """A streaming job defined by its input stream, batch handler and result table."""

    name: str
    stream: DataFrame
    process: Callable[[MicroBatch], None]
    result: TableSpec
    output_mode: str = "append"

    def start(
        self, warehouse: Warehouse, interval: str | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint in `warehouse` with a trigger `interval` such as '5 minutes'.

        Without `interval`, the job processes all available data and then stops.
        """

        def process_batch(rows: DataFrame, batch_id: int) -> None:
            self.process(MicroBatch(warehouse, self.name, batch_id, rows))

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", warehouse.path("checkpoints", self.name))
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )

    def catch_up(self, warehouse: Warehouse) -> DataFrame:
        """Process all available data and return the result table."""
        self.start(warehouse).awaitTermination()
        return warehouse.read(self.result)
