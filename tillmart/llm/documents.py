"""Helpers for computing on narrow projections and joining the results back to the documents.

A documents table has at least `doc_id` and `text`. Operators that return documents preserve all
their columns, regardless of name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmart.operators.joins import fits_broadcast, lookup_join
from tillmart.operators.ordered import GroupOrder
from tillmart.session import materialize_as_files


def row_key(*content_cols: str) -> Column:
    """Build a non-null join `key` that distinguishes rows even if `doc_id` is null or duplicated.

    Rows with the same key match on `doc_id` and `content_cols`, so they get the same results.
    """
    content_hash = F.xxhash64(*content_cols, *map(F.isnull, content_cols))
    return F.struct("doc_id", content_hash.alias("content")).alias("key")


def broadcast_join_if_small(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Use a broadcast join if the materialized `lookup_df` is small enough, else a shuffle join."""
    lookup_df = materialize_as_files(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return lookup_join(df, lookup_df, keys, how)


def attach_document(df: DataFrame, documents: DataFrame, key: Column) -> DataFrame:
    """Deduplicate `documents` by `key` and join them to `df` as a `document` struct."""
    # Stored keys have nullable fields. Casting at the join instead would shuffle the texts twice.
    key = key.cast(df.schema["key"].dataType).alias("key")
    keyed = documents.select(key, F.struct("*").alias("document"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    deduplicated = (
        keyed.withColumn("repeat", row_number)
        .filter(F.col("repeat") == 1)
        .drop("repeat")
    )
    return df.join(deduplicated, "key")


def with_file_order_sequence(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and `text` with a zero-based `sequence` number in Parquet file order.

    Spark reads files in arbitrary order, so this preserves a sorted table's order for the next
    job. The number is null if file metadata is unavailable.
    """
    try:
        metadata = documents.metadataColumn("_metadata")
        path = metadata["file_path"].alias("path")
        row_index = metadata["row_index"].alias("row")
        indexed = documents.select("doc_id", "text", path, row_index)
    except AnalysisException:
        return documents.select(
            "doc_id", "text", F.lit(None).cast("long").alias("sequence")
        )
    # Part numbers can exceed their zero-padded width, so sort by path length first.
    by_file = indexed.groupBy(F.length("path").alias("length"), "path")
    files = materialize_as_files(by_file.agg(F.max("row").alias("last_row")))
    order = GroupOrder.of(files, [], ["length", "path"])
    offsets = order.with_totals_before(files, start=F.col("last_row") + 1)
    sequence = (F.col("start") + F.col("row")).alias("sequence")
    return broadcast_join_if_small(indexed, offsets, ["path"], "inner").select(
        "doc_id", "text", sequence
    )
