"""Repeat purchase prediction using logistic regression on recency and frequency features.

The model trains on the period just before the cutoff, with features computed as of that period's
start, so sales on or after the cutoff cannot leak into a prediction. A history shorter than two
such periods is split in half, and its time axis is scaled so the second half spans a full period.
"""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmart.models.metrics import report_metrics
from tillmart.operators.rows import literal_rows
from tillmart.operators.sales import filter_purchases
from tillmart.schemas import TableSpec
from tillmart.session import materialize
from tillmart.storage.warehouse import Warehouse

REPEAT_MODEL = TableSpec(
    "repeat_purchase_model", "feature string, weight double", ("feature",)
)


def _features() -> dict[str, Column]:
    visits_missed = F.col("recency_days") * F.col("days") / (F.col("tenure_days") + 30)
    return {
        "recency": F.log1p("recency_days"),
        "tenure": F.log1p("tenure_days"),
        "days": F.log1p("days"),
        "days_last_quarter": F.log1p("days_last_quarter"),
        "days_last_year": F.log1p("days_last_year"),
        "visits_missed": F.log1p(visits_missed),
    }


def customers_at(
    fact: DataFrame, cutoff: date, horizon: timedelta, time_scale: float = 1
) -> DataFrame:
    """Return each prior buyer's features as of `cutoff` and a `bought` label for `horizon`."""
    age_days = F.datediff(F.lit(cutoff), "order_date") * time_scale
    prior_age_days = F.when(age_days > 0, age_days)
    return (
        filter_purchases(fact)
        .filter(F.col("order_date") < cutoff + horizon)
        .select("customer_id", "order_date")
        .distinct()
        .groupBy("customer_id")
        .agg(
            F.min(prior_age_days).alias("recency_days"),
            F.max(prior_age_days).alias("tenure_days"),
            F.count(prior_age_days).alias("days"),
            F.count_if(prior_age_days <= 91).alias("days_last_quarter"),
            F.count_if(prior_age_days <= 365).alias("days_last_year"),
            F.bool_or(age_days <= 0).alias("bought"),
        )
        .filter(F.col("days") > 0)
    )


def train_model(
    warehouse: Warehouse, fact: DataFrame, cutoff: date, horizon: timedelta
) -> DataFrame:
    """Train on sales before `cutoff`, then save and return the weights.

    Feature weights can only be fitted when both label classes are present. Otherwise the model
    is intercept-only and predicts the smoothed repeat purchase rate.
    """
    (history_days,) = (
        filter_purchases(fact)
        .agg(F.max(F.datediff(F.lit(cutoff), "order_date")))
        .first()
    )
    label_period = min(horizon, timedelta(days=max((history_days or 0) // 2, 1)))
    training_data = materialize(
        customers_at(
            fact, cutoff - label_period, label_period, horizon / label_period
        ).select(
            array_to_vector(F.array(*_features().values())).alias("features"),
            F.col("bought").cast("double").alias("label"),
        )
    )
    label_counts = Counter(dict(training_data.groupBy("label").count().collect()))
    weights = {"intercept": math.log((label_counts[1] + 1) / (label_counts[0] + 1))}
    if len(label_counts) == 2:
        model = LogisticRegression(regParam=1e-3, tol=1e-4, maxIter=50).fit(
            training_data
        )
        weights = dict(
            zip(_features(), model.coefficients.tolist()), intercept=model.intercept
        )
    weight_rows = literal_rows(
        warehouse.spark, list(weights.items()), REPEAT_MODEL.columns
    )
    return warehouse.write(REPEAT_MODEL, weight_rows)


def score_customers(customers: DataFrame, model: DataFrame) -> DataFrame:
    """Add a saved model's predicted `probability` to `customers_at` output for any cutoff."""
    features = {**_features(), "intercept": F.lit(1.0)}
    log_odds = sum(features[feature] * weight for feature, weight in model.collect())
    return customers.withColumn("probability", 1 / (1 + F.exp(-log_odds)))


def _compute_roc_auc(scored: DataFrame) -> tuple[float | None, float | None]:
    """Return the ROC AUC of the model and of a baseline that ranks recent buyers first.

    Probabilities are truncated to four decimals and recency is in days, bounding the window size.
    """
    rankings = {
        "model": F.floor(F.col("probability") * 10_000),
        "recency": -F.col("recency_days"),
    }
    positives = F.col("buyers").cast("double")
    negatives = F.col("others")
    cumulative_negatives = F.sum(negatives).over(
        Window.partitionBy("ranking").orderBy("level")
    )
    auc_by_ranking = dict(
        scored.withColumns(rankings)
        .unpivot("bought", list(rankings), "ranking", "level")
        .groupBy("ranking", "level")
        .agg(
            F.count_if("bought").alias("buyers"),
            F.count_if(~F.col("bought")).alias("others"),
        )
        .withColumn("wins", positives * (cumulative_negatives - negatives / 2))
        .groupBy("ranking")
        .agg(F.try_divide(F.sum("wins"), F.sum(positives) * F.sum(negatives)))
        .collect()
    )
    return auc_by_ranking.get("model"), auc_by_ranking.get("recency")


def backtest(
    warehouse: Warehouse, fact: DataFrame, start: date, end: date
) -> DataFrame:
    """Predict repeat purchases from `start` through `end` and report evaluation metrics."""
    horizon = end - start + timedelta(days=1)
    model = train_model(warehouse, fact, start, horizon)
    scored = materialize(
        score_customers(customers_at(fact, start, horizon), model).select(
            "customer_id", "recency_days", "bought", "probability"
        )
    )
    label = F.col("bought").cast("double")
    errors = scored.agg(
        F.avg((F.col("probability") - label) ** 2), F.var_pop(label)
    ).first()
    metrics = {
        "area_under_roc": _compute_roc_auc(scored),
        "mean_squared_error": errors,
        "fitted_features": (model.count() - 1, 0),
    }
    report_metrics(warehouse, "repeat_purchase", metrics)
    return scored
