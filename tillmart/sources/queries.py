"""Queries that read the two sales feeds as typed rows from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.schemas import OFFLINE_LINES, ONLINE_FILES, TableSpec
from tillmart.sources.inputs import Inputs
from tillmart.sources.offline_feed import OFFLINE_FIELDS, offline_records
from tillmart.sources.online_feed import (
    ONLINE_FIELDS,
    online_records,
    find_unreadable_files,
)
from tillmart.storage.warehouse import Warehouse

UNREADABLE_FILES = TableSpec(
    "unreadable_files", "file_id bigint, received_at timestamp", sparse=True
)


def read_online_json(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return one typed row per order in the JSON files, with malformed values set to null.

    Files that are not a JSON array are skipped and recorded in the warehouse at `output`.
    """
    files = Inputs(spark, folder).read(ONLINE_FILES)
    Warehouse.at(spark, output).write(UNREADABLE_FILES, find_unreadable_files(files))
    records = online_records(files).filter(F.isnotnull("record_no"))
    return records.select("file_id", "record_no", *ONLINE_FIELDS, "well_formed")


def read_offline_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per CSV line, with malformed values set to null."""
    records = offline_records(Inputs(spark, folder).read(OFFLINE_LINES))
    line_id = F.col("record_no").alias("line_id")
    return records.select(line_id, "file_id", "readable", *OFFLINE_FIELDS).distinct()
