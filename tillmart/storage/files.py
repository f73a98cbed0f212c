"""Read and write small metadata files on any file system that Spark can write to."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

_ENTRY_FILENAME = "entry.json"


class Folder:
    """A folder accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._root = self._to_path(path)
        self._files = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the folder is missing."""
        if not self._files.exists(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def full_path(self) -> str:
        """Return the fully qualified path. The folder must exist."""
        if not self._files.exists(self._root):
            raise FileNotFoundError(self.path)
        return self._files.makeQualified(self._root).toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._to_path(self._root, name))

    def remove(self, name: str) -> None:
        self._files.delete(self._to_path(self._root, name), True)

    def size_in_bytes(self) -> int:
        return self._files.getContentSummary(self._root).getLength()

    def read_entry(self, name: str) -> dict:
        stream = self._files.open(
            self._to_path(self._root, f"{name}/{_ENTRY_FILENAME}")
        )
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def claim_entry(self, name: str, content: dict) -> bool:
        """Atomically write `content` to `name`; return False if another writer created it first.

        The entry is written to a hidden temporary folder and then renamed. A rename never
        overwrites a non-empty folder, so reading the entry back shows which writer succeeded.
        """
        writer_id = uuid.uuid4().hex
        temp_path = self._to_path(self._root, f"_draft-{writer_id}")
        stream = self._files.create(self._to_path(temp_path, _ENTRY_FILENAME), False)
        try:
            stream.write(json.dumps({**content, "writer": writer_id}).encode())
        finally:
            stream.close()
        self._files.rename(temp_path, self._to_path(self._root, name))
        return self.read_entry(name)["writer"] == writer_id
