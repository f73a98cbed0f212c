"""Publish tables to a relational database over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from tillmart.schemas import TableSpec
from tillmart.session import materialize_as_files, scratch_path
from tillmart.storage.merge import RowMismatchError

URL_SETTING = "spark.tillmart.jdbcUrl"

_MAX_ATTEMPTS = 3
_DERBY_VARCHAR_LIMIT = 32_672


@dataclass(frozen=True)
class Database:
    """A database at a JDBC URL. `connections` limits the number of concurrent write tasks.

    Some databases cannot compare or group by Spark's default JDBC type for strings. If
    `varchar_limit` is set, new tables use VARCHAR for string columns not listed in `free_text`.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    varchar_limit: int | None = None

    @classmethod
    def of_session(cls, spark: SparkSession) -> Database:
        """Return the database configured by `URL_SETTING`.

        If it is unset, local mode falls back to an embedded Derby database in the session's
        scratch directory. Other processes cannot access that, so a cluster must configure a URL.
        """
        if url := spark.conf.get(URL_SETTING, None):
            return cls(spark, url)
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        db_path = scratch_path(spark, "database").removeprefix("file:")
        spark.sparkContext.setSystemProperty(
            "derby.stream.error.file", f"{db_path}.log"
        )
        url = f"jdbc:derby:directory:{db_path};create=true"
        return cls(spark, url, varchar_limit=_DERBY_VARCHAR_LIMIT)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, table, properties=dict(self.properties))

    def publish(self, spec: TableSpec, rows: DataFrame) -> int:
        """Replace a table's rows in one transaction and return the new row count.

        Executors load a staging table in parallel, each in its own transaction. The target keeps
        its grants, indexes and views because only its rows are replaced. A task retried after
        committing leaves duplicates in the staging table; the row count check detects this and
        the load is retried.
        """
        # Materialize first so the connection limit does not reduce upstream parallelism.
        rows = materialize_as_files(rows.select(spec.schema.names))
        expected_count = rows.count()
        self._write(rows.limit(0), spec.name, "ignore", **self._column_types(spec))
        for _ in range(_MAX_ATTEMPTS):
            with self._staged(
                rows, spec.name
            ) as staging_table, self._transaction() as statement:
                result_set = statement.executeQuery(
                    f"SELECT COUNT(*) FROM {staging_table}"
                )
                if result_set.next() and result_set.getLong(1) == expected_count:
                    statement.executeLargeUpdate(f"DELETE FROM {spec.name}")
                    return statement.executeLargeUpdate(
                        f"INSERT INTO {spec.name} SELECT * FROM {staging_table}"
                    )
        raise RowMismatchError(
            f"could not stage exactly {expected_count} rows for {spec.name}"
        )

    def _column_types(self, spec: TableSpec) -> dict[str, str]:
        """Return the writer option that maps bounded-length string columns to VARCHAR."""
        varchars = ", ".join(
            f"{column.name} varchar({self.varchar_limit})"
            for column in spec.schema
            if column.dataType == StringType() and column.name not in spec.free_text
        )
        return (
            {"createTableColumnTypes": varchars}
            if varchars and self.varchar_limit
            else {}
        )

    def _write(self, rows: DataFrame, table: str, mode: str, **options: str) -> None:
        writer = rows.write.options(
            numPartitions=self.connections, batchsize=10_000, **options
        )
        writer.jdbc(self.url, table, mode, dict(self.properties))

    @contextmanager
    def _staged(self, rows: DataFrame, target_table: str) -> Iterator[str]:
        staging_table = f"{target_table}_load_{uuid.uuid4().hex[:12]}"
        self._write(rows.limit(0), staging_table, "errorifexists")
        try:
            self._write(rows, staging_table, "append")
            yield staging_table
        finally:
            with self._transaction() as statement:
                statement.execute(f"DROP TABLE {staging_table}")

    @contextmanager
    def _transaction(self) -> Iterator:
        """Yield a JDBC statement, committing on success and rolling back on failure."""
        java = self.spark.sparkContext._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        finally:
            connection.rollback()
            connection.close()
