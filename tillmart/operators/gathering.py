"""Range partitioning of large DataFrames with evenly sized partitions and low shuffle volume.

Spark's row-based shuffle format is several times larger than the same rows in Parquet. Here each
task batches its rows by target partition and shuffles them as compressed Parquet blobs ("packs").
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

TASK = "_task"

ROWS_PER_TASK = 200_000
_ROWS_PER_PACK = 32_768

# A task buffers `_BUFFER_BYTES` per `_PACKS_PER_BUFFER` targets and has at most `_FAN_OUT` targets.
_BUFFER_BYTES = 16 * 1024 * 1024
_PACKS_PER_BUFFER = 256
_FAN_OUT = 2048


@dataclass(frozen=True)
class RangePartitioner:
    """Split rows into `tasks` partitions by ranges of a low-cardinality column, such as a date.

    Rows with a frequent value span several partitions, but those that also match on `spread_by`
    stay co-located. `places` holds each value's row count and starting row offset.
    """

    by: str
    spread_by: Sequence[str]
    places: DataFrame
    tasks: int

    @classmethod
    def of(
        cls, rows: DataFrame, range_col: str, salt_cols: Sequence[str]
    ) -> RangePartitioner | None:
        """Build a partitioner for `rows`, or return `None` if they fill at most one task per core."""
        num_partitions = math.ceil(rows.count() / ROWS_PER_TASK)
        if num_partitions <= rows.sparkSession.sparkContext.defaultParallelism:
            return None
        value_counts = rows.groupBy(F.col(range_col).alias("_value")).agg(
            F.count("*").alias("_size")
        )
        start_offset = F.sum("_size").over(Window.orderBy("_value")) - F.col("_size")
        return cls(
            range_col,
            salt_cols,
            value_counts.withColumn("_start", start_offset),
            num_partitions,
        )

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition `rows` and add the partition ID as `TASK`. Grouping by it needs no shuffle."""
        return _shuffle_to_tasks(self._placed(rows), self.tasks)

    def with_values(
        self,
        gathered: DataFrame,
        candidate_rows: DataFrame,
        lookup: DataFrame,
        key: str,
    ) -> DataFrame:
        """Left-join `gathered` to a `lookup` with one row per `key`, without reshuffling `gathered`.

        `candidate_rows` are the rows that may match, taken from before `gather`; they should
        contain no hot keys. Each partition receives one copy of the lookup rows for its keys.
        """
        required_keys = (
            self._placed(candidate_rows).select(key, TASK).repartition(key).distinct()
        )
        partitioned_lookup = required_keys.join(lookup, key).repartitionById(
            self.tasks, TASK
        )
        return gathered.join(
            partitioned_lookup.hint("shuffle_hash"), [TASK, key], "left"
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        row_offset = F.col("_start") + F.pmod(
            F.xxhash64(*self.spread_by), F.col("_size")
        )
        partition_id = (
            (F.zeroifnull(row_offset) / ROWS_PER_TASK).cast("int").alias(TASK)
        )
        join_condition = F.col(self.by).eqNullSafe(F.col("_value"))
        return rows.join(F.broadcast(self.places), join_condition, "left").select(
            *rows.columns, partition_id
        )


def _shuffle_to_tasks(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Shuffle `rows` to the partitions given by their `TASK` column.

    With unbounded fan-out, packs would shrink and their count would grow quadratically with the row
    count. Above `_FAN_OUT` partitions, rows are first shuffled by partition range, then repacked.
    """
    num_stages = max(1, math.ceil(math.log(num_partitions, _FAN_OUT)))
    fan_out = math.ceil(num_partitions ** (1 / num_stages))
    initial_width, *remaining_widths = (
        fan_out**stage for stage in reversed(range(num_stages))
    )
    packs = _pack_rows(rows, initial_width, fan_out)
    for range_width in remaining_widths:
        packs_by_range = packs.hint("rebalance", TASK).sortWithinPartitions(TASK)
        packs = _pack_rows(packs_by_range, range_width, fan_out, anew=True)
    return _unpack_rows(
        packs.repartitionById(num_partitions, TASK), rows.drop(TASK).schema
    )


def _pack_rows(
    rows: DataFrame, range_width: int, fan_out: int, anew: bool = False
) -> DataFrame:
    """Serialize `rows` into bounded Parquet packs, grouped by ranges of `range_width` partitions.

    If `anew` is set, the input holds packs whose rows are repacked. The output `TASK` is the range
    index. The buffer is sized to fill the packs of `fan_out` ranges.
    """
    max_buffer_bytes = _BUFFER_BYTES * math.ceil(fan_out / _PACKS_PER_BUFFER)
    # With a high fan-out, packs are too small to benefit from dictionary encoding.
    write_options = {
        "compression": "zstd",
        "use_dictionary": False,
        "write_statistics": False,
    }

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pack in (pack for batch in batches for pack in batch["pack"]):
            parquet_file = pq.ParquetFile(pa.BufferReader(pack.as_buffer()))
            yield from parquet_file.read(use_threads=False).to_batches()

    def serialize_buffer(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by(TASK)
        start = 0
        range_counts = pc.divide(table[TASK], range_width).value_counts().to_pylist()
        if range_width == 1:
            table = table.drop_columns(TASK)
        for range_id, row_count in (entry.values() for entry in range_counts):
            range_rows = table.slice(start, row_count)
            for offset in range(0, row_count, _ROWS_PER_PACK):
                sink = pa.BufferOutputStream()
                pq.write_table(
                    range_rows.slice(offset, _ROWS_PER_PACK), sink, **write_options
                )
                yield pa.record_batch(
                    {
                        TASK: pa.array([range_id], pa.int32()),
                        "pack": [sink.getvalue().to_pybytes()],
                    }
                )
            start += row_count

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in unpack_batches(batches) if anew else batches:
            buffer.append(batch)
            if (buffered_bytes := buffered_bytes + batch.nbytes) >= max_buffer_bytes:
                yield from serialize_buffer(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from serialize_buffer(buffer)

    return rows.mapInArrow(pack_batches, f"{TASK} int, pack binary")


def _unpack_rows(packs: DataFrame, schema: StructType) -> DataFrame:
    """Deserialize `packs` into rows, keeping the `TASK` column.

    The UDF runs over a separate window for each pack. With a regular function, Spark would lose
    track of the partitioning by `TASK` and shuffle the rows again to group them.
    """

    @F.arrow_udf(ArrayType(schema.toNullable()))
    def deserialize_pack(pack: pa.Array) -> pa.Scalar:
        table = pq.ParquetFile(pa.BufferReader(pack[0].as_buffer())).read(
            use_threads=False
        )
        columns = [column.combine_chunks() for column in table.columns]
        rows = pa.StructArray.from_arrays(columns, table.column_names)
        return pa.ListArray.from_arrays([0, len(rows)], rows)[0]

    packs_with_ids = packs.withColumn("pack_no", F.monotonically_increasing_id())
    unpacked = packs_with_ids.withColumn(
        "rows", deserialize_pack("pack").over(Window.partitionBy(TASK, "pack_no"))
    )
    return unpacked.select(F.inline("rows"), TASK)
