"""Run NumPy and Arrow code inside Spark tasks on size-bounded batches of text."""

from __future__ import annotations

import io
import re
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillmart.session import scratch_path

SLICE_BYTES = 2 * 1024 * 1024
# Fixed per-row overhead, which also bounds the row count of a slice of very short texts.
_ROW_BYTES = 512
# Longer texts are processed in chunks of about this many characters or bytes.
STRETCH_LENGTH = 256 * 1024

WHITE_SPACE = list(b" \t\n\v\f\r")

# Dictionary-encoded byte runs: the distinct values, then each run's dictionary index and row index.
Runs = tuple[np.ndarray, np.ndarray, np.ndarray]

_PACKAGE = Path(__file__).parents[1]
_ARCHIVE = f"{_PACKAGE.name}-tasks.zip"
_shipping_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    with _shipping_lock:
        if _PACKAGE.is_dir() and not any(
            name.endswith(_ARCHIVE) for name in sc.listFiles
        ):
            sc.addPyFile(_write_archive(spark))


def _write_archive(spark: SparkSession) -> str:
    sc, buffer = spark.sparkContext, io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(_PACKAGE.parent)), module.read_bytes()
            )
    path = sc._jvm.org.apache.hadoop.fs.Path(scratch_path(spark, "code"), _ARCHIVE)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    stream = fs.create(path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    return fs.makeQualified(path).toUri().toString()


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    columns: StructType | str,
) -> DataFrame:
    """Apply `func` with `mapInArrow`, after making this package importable on the executors."""
    ship_library(rows.sparkSession)
    return rows.mapInArrow(func, columns)


def map_column(
    rows: DataFrame,
    name: str,
    func: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    columns: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace a string or binary column with the `columns` that `func` computes for each slice."""
    passthrough_fields = [field for field in rows.schema if field.name != name]
    schema = StructType(passthrough_fields + StructType.fromDDL(columns).fields)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, name, slice_bytes):
            arrays = [*batch.drop_columns(name).columns, *func(batch[name])]
            yield pa.RecordBatch.from_arrays(arrays, schema.names)

    return map_batches(rows, process_batches, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], name: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most `slice_bytes` of column `name`, plus one value."""
    for batch in batches:
        sizes = pc.binary_length(batch[name]).fill_null(0).to_numpy() + np.int64(
            _ROW_BYTES
        )
        _, starts = np.unique(
            (np.cumsum(sizes) - sizes) // slice_bytes, return_index=True
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def chunk_text[Text: (str, bytes)](
    text: Text, boundary: re.Pattern[Text]
) -> Iterator[Text]:
    """Yield the full text in consecutive chunks, splitting only where a `boundary` match starts."""
    start = 0
    while match := boundary.search(text, start + STRETCH_LENGTH):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def split_runs(
    texts: pa.Array, byte_classes: np.ndarray, chunk_bytes: int
) -> Iterator[Runs]:
    """Split texts into runs of bytes of the same class, dropping runs of class 0.

    Runs are yielded in order, in chunks of about `chunk_bytes`. A run never spans two chunks.
    """
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = encoded.buffers()
    text_bounds = np.frombuffer(offsets, np.int64)[encoded.offset :][: len(encoded) + 1]
    data = np.frombuffer(content, np.uint8)
    delimiter = re.compile(
        b"[%b]" % re.escape(bytes(np.flatnonzero(byte_classes == 0).tolist()))
    )
    start, data_end = text_bounds[0], text_bounds[-1]
    while start < data_end:
        match = delimiter.search(data, start + chunk_bytes, data_end)
        end = match.start() if match else data_end
        yield _split_chunk_runs(
            data[start:end], text_bounds.clip(start, end) - start, byte_classes
        )
        start = end


def _split_chunk_runs(
    data: np.ndarray, text_bounds: np.ndarray, byte_classes: np.ndarray
) -> Runs:
    class_ids = byte_classes[data]
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[text_bounds] = True
    run_bounds = np.flatnonzero(is_boundary)
    keep_mask = class_ids[run_bounds[:-1]] != 0

    buffers = [None, pa.py_buffer(run_bounds), pa.py_buffer(data)]
    runs = pa.Array.from_buffers(pa.large_binary(), len(keep_mask), buffers).filter(
        keep_mask
    )
    encoded = runs.dictionary_encode()
    runs_per_text = np.diff(np.searchsorted(run_bounds[:-1][keep_mask], text_bounds))
    row_indices = np.repeat(np.arange(len(runs_per_text)), runs_per_text)
    return (
        encoded.dictionary.to_numpy(zero_copy_only=False),
        encoded.indices.to_numpy(),
        row_indices,
    )
