"""Forecast daily demand per category as shop-wide level * weekday profile * category share.

Daily sales for a single category are noisy, so the level and profile are estimated shop-wide. Major
promotion days are not representative of normal demand and are excluded from all three factors.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmart.models.metrics import report_metrics
from tillmart.operators.sales import filter_purchases, with_category
from tillmart.session import materialize
from tillmart.storage.warehouse import Warehouse

# Exponential decay half-lives in days: one for the level, one for the profile and shares.
_LEVEL_HALF_LIFE = 14
_MIX_HALF_LIFE = 84

# A day whose units exceed this multiple of its weekday's median is treated as a promotion.
_PROMOTION_FACTOR = 2.5


def daily_units(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sum the units purchased per category and day."""
    categorised = with_category(filter_purchases(sales), products).filter(
        F.isnotnull("category")
    )
    return categorised.groupBy("category", "order_date").agg(
        F.sum("quantity").alias("units")
    )


def _baseline_daily_units(history: DataFrame, start: date) -> DataFrame:
    """Return `shop_units` for each non-promotion day before `start`, including zero-sales days."""
    history_end = F.lit(start - timedelta(days=1))
    calendar = history.agg(F.sequence(F.min("order_date"), history_end).alias("all"))
    totals = history.groupBy("order_date").agg(F.sum("units").alias("shop_units"))
    median_units = F.median("shop_units").over(
        Window.partitionBy(F.year("order_date"), "weekday")
    )
    return (
        calendar.select(F.explode("all").alias("order_date"))
        .join(totals, "order_date", "left")
        .withColumn("weekday", F.weekday("order_date"))
        .withColumn(
            "is_promotion", F.col("shop_units") > median_units * _PROMOTION_FACTOR
        )
        .fillna({"shop_units": 0, "is_promotion": False})
        .filter(~F.col("is_promotion"))
    )


def forecast_units(units: DataFrame, start: date, end: date) -> DataFrame:
    """Return `forecast_units` per category and day from `start` to `end`, using only prior days."""

    def decayed_sum(expr: str, half_life: int) -> Column:
        weight = F.pow(0.5, F.datediff(F.lit(start), "order_date") / half_life)
        return F.sum(weight * F.expr(expr))

    history = units.filter(F.col("order_date") < start)
    weekday_window = Window.partitionBy("weekday")
    profile = F.try_divide(
        decayed_sum("shop_units", _MIX_HALF_LIFE).over(weekday_window),
        decayed_sum("1", _MIX_HALF_LIFE).over(weekday_window),
    )
    baseline_days = materialize(
        _baseline_daily_units(history, start).withColumn("profile", profile)
    )
    level, shop_units = baseline_days.agg(
        F.try_divide(
            decayed_sum("shop_units", _LEVEL_HALF_LIFE),
            decayed_sum("profile", _LEVEL_HALF_LIFE),
        ),
        decayed_sum("shop_units", _MIX_HALF_LIFE),
    ).first()

    baseline_units = decayed_sum("if(shop_units is null, 0, units)", _MIX_HALF_LIFE)
    forecast = F.zeroifnull(F.col("share") * F.col("profile") * F.lit(level))
    return (
        history.join(baseline_days, "order_date", "left")
        .groupBy("category")
        .agg(F.try_divide(baseline_units, F.lit(shop_units)).alias("share"))
        .withColumn("order_date", F.explode(F.sequence(F.lit(start), F.lit(end))))
        .withColumn("weekday", F.weekday("order_date"))
        .join(baseline_days.select("weekday", "profile").distinct(), "weekday", "left")
        .select("category", "order_date", forecast.alias("forecast_units"))
    )


def backtest(
    warehouse: Warehouse, sales: DataFrame, products: DataFrame, start: date, end: date
) -> DataFrame:
    """Forecast a past period and report the error against a weekly seasonal naive baseline."""
    units = materialize(daily_units(sales, products))
    join_keys = ["category", "order_date"]
    reference_date = F.date_add(
        F.lit(start), F.datediff("order_date", F.lit(start)) % 7 - 7
    )
    naive_forecast = units.toDF("category", "repeated", "repeated_units")
    comparison = materialize(
        forecast_units(units, start, end)
        .join(units.toDF(*join_keys, "actual_units"), join_keys, "left")
        .withColumn("repeated", reference_date)
        .join(naive_forecast, ["category", "repeated"], "left")
        .fillna(0, ["actual_units", "repeated_units"])
    )
    errors = comparison.agg(
        F.sum(F.abs(F.col("actual_units") - F.col("forecast_units"))),
        F.sum(F.abs(F.col("actual_units") - F.col("repeated_units"))),
    ).first()
    report_metrics(warehouse, "demand_forecast", {"absolute_error": errors})
    return comparison.select(*join_keys, "actual_units", "forecast_units")
