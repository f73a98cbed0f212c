"""Checks for primary and foreign key constraints, which file-based tables do not enforce."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillmart.functions.money import total
from tillmart.functions.text import fold
from tillmart.operators.history import open_versions
from tillmart.operators.joins import lookup_join, with_dimensions
from tillmart.operators.rows import union_all
from tillmart.session import materialize_as_files, small_tasks


def find_duplicate_keys(df: DataFrame, key: Column) -> DataFrame:
    """Return each `key_value` that occurs more than once, with its `row_count`.

    Nearly all keys are unique, so a plain aggregate would build a hash table over a task's entire
    input, however large the file's row groups are. Instead, keys are pre-aggregated per Arrow
    batch, which still reduces hot keys, and partial counts are sorted and summed after the shuffle.
    """

    def count_keys_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                batch[0].value_counts().flatten(), ["key_value", "row_count"]
            )

    keys = df.select(key.alias("key_value"))
    schema = StructType([*keys.schema, StructField("row_count", LongType())])
    total_count = F.sum("row_count").over(Window.partitionBy("key_value"))
    counts = keys.mapInArrow(count_keys_per_batch, schema).withColumn(
        "row_count", total_count
    )
    return counts.filter(F.col("row_count") > 1).distinct()


def find_primary_key_violations(
    sales: DataFrame, customer_history: DataFrame, product_history: DataFrame
) -> DataFrame:
    """Find primary keys that would be duplicated in either dimension or in the fact table."""
    duplicates_by_table = {
        "customers": find_duplicate_keys(
            open_versions(customer_history), F.col("customer_id")
        ),
        "products": find_duplicate_keys(
            open_versions(product_history), F.col("product_id")
        ),
        "fact_sales": find_duplicate_keys(sales, F.col("order_id")),
    }
    return union_all(
        *(
            df.select(F.lit(name).alias("target"), "*")
            for name, df in duplicates_by_table.items()
        )
    )


def find_mart_key_violations(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Find (date, product) keys that have a null date or are duplicated at the mart's finer grain."""
    grain_cols = ["order_date", "product_id", "name", "transaction_type", "store_id"]
    problem = F.when(F.isnull("order_date"), "null_date").when(
        F.col("mart_rows") > 1, "duplicate"
    )
    # Few sales share a mart row, so partial aggregation before the shuffle would only waste memory.
    violations = (
        with_dimensions(sales, {"customer_id": customers.select("customer_id", "name")})
        .select(grain_cols)
        .repartition(*grain_cols)
        .distinct()
        .groupBy("order_date", "product_id")
        .agg(F.count("*").alias("mart_rows"))
        .withColumn("problem", problem)
        .filter(F.isnotnull("problem"))
    )
    with small_tasks(sales.sparkSession):
        return materialize_as_files(violations)


def find_orphan_keys(sales: DataFrame, history: DataFrame, dimension: str) -> DataFrame:
    """Find foreign keys in sales with no open version in `dimension` ('customer' or 'product')."""
    key = F.col(f"{dimension}_id").alias("key_value")
    sales_by_key = sales.groupBy(key).agg(
        F.count("*").alias("sale_count"), total("price").alias("revenue")
    )
    dimension_keys = history.groupBy(key).agg(
        F.bool_or(F.isnull("valid_to")).alias("is_open")
    )
    reason = F.when(F.isnull("is_open"), "unknown").when(~F.col("is_open"), "closed")
    return (
        sales_by_key.join(dimension_keys, "key_value", "left")
        .withColumns({"dimension": F.lit(dimension), "reason": reason})
        .filter(F.isnotnull("reason"))
        .select("dimension", "key_value", "reason", "sale_count", "revenue")
    )


def find_misspelled_keys(
    sales: DataFrame, history: DataFrame, dimension: str
) -> DataFrame:
    """Find orphan ids that match exactly one current id, ignoring case and surrounding spaces."""
    key = f"{dimension}_id"
    normalized_keys = (
        open_versions(history)
        .groupBy(fold(key).alias("spelling"))
        .agg(
            F.min(key).alias("suggested_id"),
            (F.min(key) == F.max(key)).alias("is_sole"),
        )
        .filter("is_sole")
    )
    orphans = find_orphan_keys(sales, history, dimension).withColumn(
        "spelling", fold("key_value")
    )
    return lookup_join(orphans, normalized_keys, ["spelling"], "inner").select(
        "dimension", "key_value", "suggested_id", "sale_count", "revenue"
    )
