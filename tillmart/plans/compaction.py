"""Compact the small files left by repeated appends to a table."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.functions.clock import month_start
from tillmart.functions.money import total
from tillmart.schemas import TableSpec
from tillmart.session import shuffle_partitions
from tillmart.storage.files import Folder
from tillmart.storage.merge import require_same_rows
from tillmart.storage.table import Table, TableVersion

TARGET_FILE_BYTES = 256 * 1024 * 1024
FOLDERS_PER_PARTITION = 32


def compact(table: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> TableVersion:
    """Rewrite each partition into as few files of about the target size as possible.

    The new version is published only after verifying that it contains the same rows.
    """
    version = table.version()
    df = version.read()
    total_bytes = sum(
        Folder(table.spark, path).size_in_bytes() for path in version.locations()
    )
    num_files = total_bytes // target_file_bytes + 1
    rows_per_file = max(1, target_file_bytes * df.count() // max(total_bytes, 1))
    repartitioned_df = _repartition_for_output_files(
        df, table.spec, num_files, rows_per_file
    )
    draft = version.draft(repartitioned_df, rows_per_file=rows_per_file)
    require_same_rows(df, draft.read())
    return draft.publish()


def merge_small_folders(version: TableVersion) -> TableVersion:
    """Merge the small folders of each partition that exceeds the folder limit. Usually a no-op.

    A folder larger than all smaller ones combined is skipped, so a row is rewritten only when its
    folder doubles in size.
    """
    table = version.table
    folders_by_partition = defaultdict(list)
    small_folders = set()
    for folder in version.folders:
        folders_by_partition[folder.partition("/")[2]].append(folder)
    for folders in folders_by_partition.values():
        if len(folders) > FOLDERS_PER_PARTITION:
            sizes = {
                name: Folder(table.spark, table.location(name)).size_in_bytes()
                for name in folders
            }
            while len(sizes) > 2 and 2 * max(sizes.values()) > sum(sizes.values()):
                del sizes[max(sizes, key=sizes.get)]
            small_folders.update(sizes)
    if not small_folders:
        return version
    unchanged_folders = [
        folder for folder in version.folders if folder not in small_folders
    ]
    return version.commit(
        [
            *unchanged_folders,
            *table.stage(table.scan(small_folders).hint("rebalance")).folders,
        ]
    )


def _repartition_for_output_files(
    df: DataFrame, spec: TableSpec, num_files: int, rows_per_file: int
) -> DataFrame:
    """Assign each small table partition to one task, and split large ones by key hash."""
    if not spec.partition_by:
        return df.repartition(num_files)
    with_partition_df = df.withColumn(
        "_partition", F.struct(spec.partition().alias("value"))
    )
    # One row per partition, and those are dates or buckets, so this is safe to broadcast.
    file_counts_df = with_partition_df.groupBy("_partition").agg(
        F.ceil(F.count("*") / rows_per_file).alias("_files")
    )
    file_number = F.pmod(F.xxhash64(*spec.key), F.col("_files"))
    num_tasks = max(shuffle_partitions(df.sparkSession), num_files)
    return with_partition_df.join(
        F.broadcast(file_counts_df), "_partition"
    ).repartition(num_tasks, "_partition", file_number)


def summarize_monthly_files(store_sales: Table) -> DataFrame:
    """Return monthly sales totals and file counts for a compacted store sales table."""
    sales_by_month = (
        store_sales.read()
        .withColumn("file", F.input_file_name())
        .groupBy(month_start("transaction_date").alias("month_start"))
    )
    return sales_by_month.agg(
        F.count("*").alias("sale_count"),
        F.count_distinct("transaction_id").alias("distinct_ids"),
        F.sum("quantity").alias("total_quantity"),
        total("price").alias("revenue"),
        F.count_distinct("file").alias("file_count"),
    )
