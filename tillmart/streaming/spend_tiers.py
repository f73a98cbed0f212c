"""Track each customer's cumulative spend and tier, emitting a notice for every tier change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.functions.money import SpendTiers, total
from tillmart.schemas import TableSpec
from tillmart.session import materialize
from tillmart.streaming.runner import MicroBatch, StreamJob

CUSTOMER_TOTALS = TableSpec(
    "customer_totals",
    """customer_id string, first_date date, sale_count bigint, total_purchase decimal(28,2),
    purchase_category string""",
    key=("customer_id",),
).in_buckets()

# `from_tier` is null in a customer's first notice.
TIER_NOTICES = TableSpec(
    "tier_notices",
    """customer_id string, batch_no bigint, from_tier string, to_tier string,
    total_purchase decimal(28,2)""",
    key=("customer_id", "batch_no"),
)


def track_spend_tiers(sales: DataFrame, tiers: SpendTiers = SpendTiers()) -> StreamJob:
    """Incrementally update customer totals from each batch. Returns may downgrade a tier."""

    def aggregate_totals(df: DataFrame) -> DataFrame:
        aggregated = df.groupBy("customer_id").agg(
            F.min("first_date").alias("first_date"),
            F.sum("sale_count").alias("sale_count"),
            total("total_purchase").alias("total_purchase"),
        )
        return aggregated.withColumn(
            "purchase_category", tiers.of(F.col("total_purchase"))
        )

    def detect_tier_changes(deltas: DataFrame, existing: DataFrame) -> DataFrame:
        previous_totals = existing.select(
            "customer_id",
            F.col("purchase_category").alias("from_tier"),
            F.col("total_purchase").alias("spent_before"),
        )
        return (
            deltas.join(previous_totals, "customer_id", "left")
            .withColumn(
                "total_purchase", F.col("total_purchase") + F.zeroifnull("spent_before")
            )
            .withColumn("to_tier", tiers.of(F.col("total_purchase")))
            .filter(~F.col("to_tier").eqNullSafe(F.col("from_tier")))
        )

    def process_batch(batch: MicroBatch) -> None:
        batch_sales = batch.rows.withColumnsRenamed(
            {"order_date": "first_date", "price": "total_purchase"}
        )
        deltas = materialize(
            aggregate_totals(batch_sales.withColumn("sale_count", F.lit(1)))
        )
        # Commit notices first, because they depend on the totals from before this batch.
        totals = batch.warehouse.table(CUSTOMER_TOTALS)
        changes = detect_tier_changes(
            deltas, totals.version().read(totals.partitions_of(deltas))
        )
        batch.append(TIER_NOTICES, changes.withColumn("batch_no", F.lit(batch.number)))
        batch.fold(CUSTOMER_TOTALS, deltas, aggregate_totals)

    return StreamJob("spend_tiers", sales, process_batch, CUSTOMER_TOTALS)
