"""Locate and hash the records in WARC files, including corrupt files.

Files may be uncompressed or compressed per record. Each file is divided into extents that cover
all its bytes. An extent is either one record or the unreadable bytes between two records.

A large file is read by several tasks, each starting at the first record in its split. If that
record is nested in another record's payload, its bytes are covered twice, identically in every
replica.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillmart.llm.tasks import map_batches
from tillmart.operators.rows import union_all
from tillmart.session import shuffle_partitions
from tillmart.storage.files import Folder

SPLIT_BYTES = 128 * 1024 * 1024

_EXTENT_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "readable": pa.bool_(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
    }
)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/"
_HEADER_PATTERN = re.compile(
    _WARC_MAGIC + rb"\d\.\d+\r\n(?:(?:[ \t]|[^:\r\n]++:)[^\r\n]*+\r\n)++\r\n"
)
_FIELD_PATTERN = re.compile(
    rb"\n(content-length|warc-record-id|warc-target-uri):([^\r]*)", re.IGNORECASE
)
_RECORD_END = b"\r\n\r\n"

# Compressed records are decompressed in chunks, and only their leading bytes are kept.
_CHUNK_BYTES = 16 * 1024
_HEAD_BYTES = 1024 * 1024
_READ_AHEAD_BYTES = 8 * 1024 * 1024
_ROWS_PER_BATCH = 4_096


class _BufferedReader:
    """File reader with one bounded buffer, so records and corrupt ranges need not fit in memory."""

    def __init__(self, file: pa.NativeFile):
        self.size = file.size()
        self._file = file
        self._first = 0
        self._buffer = memoryview(b"")

    def read(self, start: int, num_bytes: int) -> memoryview:
        """Read `num_bytes` bytes from `start`, or fewer at the end of the file."""
        start, end = min(start, self.size), min(start + num_bytes, self.size)
        if start < self._first or end > self._first + len(self._buffer):
            # Buffer some earlier bytes too: a record is reread for hashing once its end is known.
            self._first = max(start - _HEAD_BYTES, 0)
            buffer_end = min(end + _READ_AHEAD_BYTES, self.size)
            self._buffer = memoryview(
                self._file.read_at(buffer_end - self._first, self._first)
            )
        return self._buffer[start - self._first : end - self._first]

    def find(self, magic: bytes, start: int, end: int) -> int | None:
        for chunk_start in range(start, min(end, self.size), _HEAD_BYTES):
            chunk = self.read(
                chunk_start, min(_HEAD_BYTES, end - chunk_start) + len(magic) - 1
            )
            if match := re.search(re.escape(magic), chunk):
                return chunk_start + match.start()
        return None

    def digest(self, start: int, end: int) -> bytes:
        hasher = hashlib.sha256()
        for chunk_start in range(start, end, _HEAD_BYTES):
            hasher.update(self.read(chunk_start, min(_HEAD_BYTES, end - chunk_start)))
        return hasher.digest()


def _parse_header(head: bytes | memoryview) -> tuple[int, dict[str, str]] | None:
    """Return the length and relevant fields of a record's header, or None if it is invalid."""
    if not (header := _HEADER_PATTERN.match(head)):
        return None
    return header.end(), {
        name.decode().lower(): value.decode(errors="replace").strip()
        for name, value in _FIELD_PATTERN.findall(header[0])
    }


def _read_plain_record(
    reader: _BufferedReader, offset: int
) -> tuple[int, dict[str, str]] | None:
    header_bytes, fields = _parse_header(reader.read(offset, _HEAD_BYTES)) or (0, {})
    if not re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", "")):
        return None
    block_end = offset + header_bytes + int(fields["content-length"])
    end = block_end + len(_RECORD_END)
    is_terminated = (
        end <= reader.size and reader.read(block_end, len(_RECORD_END)) == _RECORD_END
    )
    return (end, fields) if is_terminated else None


def _read_compressed_record(
    reader: _BufferedReader, offset: int
) -> tuple[int, dict[str, str]] | None:
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    head = b""
    while not decompressor.eof:
        if not (chunk := reader.read(offset, _CHUNK_BYTES)):
            return None
        offset += len(chunk)
        try:
            head += decompressor.decompress(chunk)[: _HEAD_BYTES - len(head)]
        except zlib.error:
            return None
    header = _parse_header(head)
    return header and (offset - len(decompressor.unused_data), header[1])


def split_extents(
    file: pa.NativeFile, compressed: bool, start: int, size: int
) -> Iterator[tuple]:
    """Yield extents for the records that start in a split and any unreadable bytes after each.

    The first split also yields any unreadable bytes at the start of the file. Tuples follow the
    `read_extents` schema, without the `archive` column.
    """
    magic, read_record = (
        (_GZIP_MAGIC, _read_compressed_record)
        if compressed
        else (_WARC_MAGIC, _read_plain_record)
    )
    reader = _BufferedReader(file)
    split_end = start + size

    def find_next_record(offset: int, search_end: int) -> tuple[int, int, dict | None]:
        while (offset := reader.find(magic, offset, search_end)) is not None:
            if record := read_record(reader, offset):
                return offset, *record
            offset += 1
        return reader.size, reader.size, None

    def build_extent(offset: int, end: int, fields: dict | None) -> tuple:
        identifiers = [
            (fields or {}).get(name) for name in ("warc-record-id", "warc-target-uri")
        ]
        return (
            offset,
            end - offset,
            reader.digest(offset, end),
            fields is not None,
            *identifiers,
        )

    record_start, record_end, fields = find_next_record(
        start, split_end if start else reader.size
    )
    prev_end = record_start if start else 0
    while True:
        if prev_end < record_start:
            yield build_extent(prev_end, record_start, None)
        if fields is None or record_start >= split_end:
            return
        yield build_extent(record_start, record_end, fields)
        prev_end = record_end
        record_start, record_end, fields = find_next_record(record_end, reader.size)


def _open_archive(path: str, content: pa.Scalar) -> pa.NativeFile:
    if content.is_valid:
        return pa.BufferReader(content.as_buffer())
    fs, fs_path = FileSystem.from_uri(quote(path, safe=":/@"))
    return fs.open_input_file(fs_path)


def read_extents(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the extents of all `.warc` and `.warc.gz` files under a folder, recursively.

    Each row has the `archive` path relative to the folder, the `offset`, `length` and SHA-256
    `digest` of the stored bytes, a `readable` flag and, if readable, `record_id` and `target_uri`.
    Spark can only read binary files whole, so files larger than `split_bytes` must be on a
    filesystem that Arrow can open.
    """

    def iter_extents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            splits = batch.drop_columns("content").to_pylist()
            for split, content in zip(splits, batch["content"]):
                archive, start = split["archive"], split["start"]
                with _open_archive(split["path"], content) as file:
                    for extent in split_extents(
                        file, archive.endswith(".gz"), start, split_bytes
                    ):
                        yield archive, *extent

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_extents(batches), _ROWS_PER_BATCH):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=_EXTENT_SCHEMA)

    files = spark.read.load(
        folder,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.{warc,warc.gz}",
    )
    length = F.col("length")
    starts = F.explode(F.sequence(F.lit(0), length - 1, F.lit(split_bytes))).alias(
        "start"
    )
    small_files = files.where(length <= split_bytes).select(
        "path", F.lit(0).alias("start"), "content"
    )
    large_file_splits = files.where(length > split_bytes).select("path", starts)
    splits = union_all(
        small_files, large_file_splits.repartition(shuffle_partitions(spark))
    )
    archive = F.substr("path", F.lit(len(Folder(spark, folder).full_path()) + 2))
    return map_batches(
        splits.withColumn("archive", archive),
        scan_splits,
        from_arrow_schema(_EXTENT_SCHEMA),
    )
