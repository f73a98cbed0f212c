"""Data-quality checks and profiling for the stored sales tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampType

from tillmart.functions.clock import local_date, duration_to_micros
from tillmart.functions.money import DIFFERENCE_TYPE, total
from tillmart.operators.as_of import AsOfLookup
from tillmart.operators.joins import lookup_join
from tillmart.operators.ordered import GroupOrder
from tillmart.operators.rows import literal_rows, union_all
from tillmart.session import materialize_as_files, small_tasks


def find_price_mismatches(sales: DataFrame, product_history: DataFrame) -> DataFrame:
    """Find sales whose amount differs from quantity times the list price at the time of sale."""
    sale_cols = ["transaction_type", "order_id", "product_id", "quantity", "price"]
    dated_sales = sales.filter(F.isnotnull("sold_local")).select(
        *sale_cols, "sold_local"
    )
    price_lookup = AsOfLookup(
        dated_sales, product_history, "product_id", "sold_local", ["price"]
    )
    with_list_price = price_lookup.attach(dated_sales, "listed")
    difference = F.col("price") - F.col("quantity") * F.col("listed.price")
    return with_list_price.filter(difference != 0).select(
        *sale_cols,
        F.col("listed.price").alias("list_price"),
        difference.cast(DIFFERENCE_TYPE).alias("difference"),
    )


def control_totals(sales: DataFrame, fact: DataFrame, mart: DataFrame) -> DataFrame:
    """Reconcile sales counts and sums with the fact and mart tables, by date and channel.

    Dates with mismatched totals need a backfill.
    """

    def project_layer(name: str, df: DataFrame, *measures: Column | str) -> DataFrame:
        projected = df.select(F.lit(name), "order_date", "transaction_type", *measures)
        return projected.toDF(
            "layer", "order_date", "transaction_type", "sales", "units", "amount"
        )

    def aggregate_layer(name: str) -> Column:
        def measure_or_zero(measure: str) -> Column:
            return F.when(F.col("layer") == name, F.col(measure)).otherwise(0)

        return F.struct(
            F.sum(measure_or_zero("sales")).alias("sale_count"),
            F.sum(measure_or_zero("units")).alias("units"),
            total(measure_or_zero("amount")).alias("revenue"),
        ).alias(name)

    layers = union_all(
        project_layer("stored", sales, F.lit(1), "quantity", "price"),
        project_layer("fact", fact, F.lit(1), "quantity", "price"),
        project_layer(
            "mart", mart, "total_order", "total_quantity", "total_price_paid"
        ),
    )
    totals = (
        layers.groupBy("order_date", "transaction_type")
        .agg(*map(aggregate_layer, ("stored", "fact", "mart")))
        .select(
            "order_date",
            "transaction_type",
            "stored.*",
            (F.col("fact") == F.col("stored")).alias("fact_agrees"),
            (F.col("mart") == F.col("stored")).alias("mart_agrees"),
        )
    )
    with small_tasks(sales.sparkSession):
        return materialize_as_files(totals)


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Compute each column's exact null count, distinct count and top frequency in one scan."""

    def cast_to_string(field: StructField) -> Column:
        is_timestamp = isinstance(field.dataType, TimestampType)
        return (F.unix_micros(field.name) if is_timestamp else F.col(field.name)).cast(
            "string"
        )

    unpivoted = df.select(
        F.posexplode(F.array(*map(cast_to_string, df.schema))).alias(
            "position", "value"
        )
    )
    # Add a zero count for every column so that an empty table still produces a profile.
    zero_counts = [(position, 0) for position in range(len(df.columns))]
    frequencies = union_all(
        unpivoted.groupBy("position", "value").count(),
        literal_rows(df.sparkSession, zero_counts, "position int, count bigint"),
    )
    non_null_count = F.when(F.isnotnull("value"), F.col("count")).otherwise(0)
    profile = frequencies.groupBy("position").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.col("count") - non_null_count).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.max(non_null_count).alias("top_count"),
    )
    column_name = F.get(F.lit(df.columns), F.col("position")).alias("column_name")
    return profile.select(F.lit(table_name).alias("table_name"), column_name, "*").drop(
        "position"
    )


def profile_load_lag(sales: DataFrame) -> DataFrame:
    """Aggregate sales by channel and load lag in days, with the cumulative share loaded."""
    lag_days = F.datediff(local_date("created_at"), "order_date").alias("lag_days")
    lags = sales.groupBy("transaction_type", lag_days).agg(
        F.count("*").alias("sale_count"), total("price").alias("revenue")
    )
    channel_window = Window.partitionBy("transaction_type")
    known_lag_count = F.sum(F.when(F.isnotnull("lag_days"), F.col("sale_count")))
    cumulative_count = known_lag_count.over(
        channel_window.orderBy(F.asc_nulls_first("lag_days"))
    )
    return lags.withColumn(
        "share_loaded", cumulative_count / known_lag_count.over(channel_window)
    )


def find_duplicate_orders(
    online: DataFrame, within: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Find online orders that duplicate an earlier order under a new id, at most `within` later."""
    orders = online.filter(F.isnotnull("order_date"))
    ordering = GroupOrder.of(
        orders,
        ["customer_id", "product_id", "quantity", "price"],
        ["order_date", "order_id"],
    )
    gap_micros = F.unix_micros("order_date") - F.unix_micros("previous.order_date")
    return (
        ordering.with_previous(orders, "previous", F.struct("order_id", "order_date"))
        .filter(gap_micros <= duration_to_micros(within))
        .withColumn("previous_order_id", F.col("previous.order_id"))
        .select(
            "order_id",
            "previous_order_id",
            "customer_id",
            "product_id",
            "price",
            "order_date",
        )
    )


def find_reporting_gaps(offline: DataFrame, min_days: int = 3) -> DataFrame:
    """Find gaps of at least `min_days` without sales between a store's consecutive sale dates."""
    store_days = offline.select("store_id", "transaction_date").dropna().distinct()
    sale_date = F.col("transaction_date")
    previous_date = F.lag(sale_date).over(
        Window.partitionBy("store_id").orderBy(sale_date)
    )
    return store_days.select(
        "store_id",
        F.date_add(previous_date, 1).alias("gap_start"),
        F.date_sub(sale_date, 1).alias("gap_end"),
        (F.datediff(sale_date, previous_date) - 1).alias("missing_days"),
    ).filter(F.col("missing_days") >= min_days)


def audit_sample(offline: DataFrame, per_store: int = 50, seed: int = 1) -> DataFrame:
    """Sample each store's sales uniformly by taking the lowest seeded transaction id hashes.

    Spark also applies the rank limit before the shuffle, so each task emits at most `per_store`
    rows for a store, regardless of the store's size.
    """
    id_hash = F.xxhash64(F.lit(seed), "transaction_id")
    rank = F.row_number().over(
        Window.partitionBy("store_id").orderBy(id_hash, "transaction_id")
    )
    sampled = offline.withColumn("draw", rank).filter(F.col("draw") <= per_store)
    store_counts = offline.groupBy("store_id").agg(F.count("*").alias("store_sales"))
    return lookup_join(sampled, store_counts, ["store_id"]).select(
        "transaction_id", "store_id", "transaction_date", "price", "store_sales"
    )
