"""Queries that train and evaluate the models on a folder of input tables.

Models and their metrics are saved to the warehouse at `output`, which defaults to a new warehouse
in the session's shared folder.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillmart.models import (
    categories,
    demand,
    elasticity,
    repeat_purchase,
    segments,
    suspicion,
)
from tillmart.reports.customers import compute_rfm_metrics
from tillmart.schemas import PRODUCT_HISTORY
from tillmart.sources.inputs import Inputs
from tillmart.storage.warehouse import Warehouse

# Default holdout periods: the last quarter and the last four weeks of 2024.
LAST_QUARTER = date(2024, 10, 1)
LAST_FOUR_WEEKS = date(2024, 12, 4)
YEAR_END = date(2024, 12, 31)


def customer_segments(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Assign each customer to one of five segments learned from recency, frequency and spend."""
    rfm_metrics = compute_rfm_metrics(Inputs(spark, folder).sales())
    model = segments.train_segment_model(Warehouse.at(spark, output), rfm_metrics)
    return segments.assign_segments(rfm_metrics, model)


def repeat_purchase_model(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    start: date = LAST_QUARTER,
    end: date = YEAR_END,
) -> DataFrame:
    """Return each prior buyer's purchase probability for a period, with the actual outcome."""
    sales = Inputs(spark, folder).sales()
    return repeat_purchase.backtest(Warehouse.at(spark, output), sales, start, end)


def category_demand_forecast(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    start: date = LAST_FOUR_WEEKS,
    end: date = YEAR_END,
) -> DataFrame:
    """Return forecast and actual units per category and day for a period."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.at(spark, output)
    return demand.backtest(
        warehouse, inputs.sales(), inputs.products("category"), start, end
    )


def suggest_product_categories(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Suggest a category for each current product from its name, training on the other products."""
    products = Inputs(spark, folder).products("product_name", "category")
    return categories.suggest_and_report(Warehouse.at(spark, output), products)


def price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the price elasticity of the quantity purchased for each category."""
    inputs = Inputs(spark, folder)
    return elasticity.price_elasticity(inputs.sales(), inputs.products("category"))


def score_suspicious_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all sales and returns by anomaly score."""
    inputs = Inputs(spark, folder)
    return suspicion.score_sales(inputs.sales(), inputs.read(PRODUCT_HISTORY))
