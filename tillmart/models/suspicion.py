"""Unsupervised anomaly scoring and ranking of sales, with no fraud labels required.

Numeric features measure a sale's deviation from the product's list price, the product's median
quantity and the customer's median spend. Each is scaled by the 1st or 99th percentile, depending
on its sign, so a common discount scores lower than a rare surcharge of the same size. Deviations
get a heavy-tailed surprisal score, and a rare sale kind or catalog status adds its log rarity.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.operators.as_of import AsOfLookup
from tillmart.operators.joins import lookup_join, with_dimensions
from tillmart.operators.ordered import GroupOrder
from tillmart.operators.rows import union_all
from tillmart.session import materialize, materialize_as_files, small_tasks

# Minimum scale per numeric feature: a log ratio this small is normal even if no sale reaches it.
_MIN_SPREAD = {"unit_price": 0.02, "amount_bought": 0.25, "customer_spend": 0.5}
_CATEGORICAL_FEATURES = ("kind_of_sale", "catalog_status")

FEATURES = (*_MIN_SPREAD, *_CATEGORICAL_FEATURES)

_TAIL_FRACTION = 0.01
_MEDIAN_ACCURACY = 100

_SALE_COLUMNS = (
    "transaction_type",
    "order_id",
    "store_id",
    "customer_id",
    "product_id",
    "order_date",
    "quantity",
    "price",
)


def _with_sale_kind(fact: DataFrame) -> DataFrame:
    """Add `kind_of_sale`. Only returns are joined to the customer's purchases."""
    quantity = F.col("quantity")
    price = F.col("price")
    join_keys = ["customer_id", "product_id"]
    is_return = (quantity < 0) & (price < 0)
    returns = fact.filter(is_return)
    purchase_totals = (
        lookup_join(
            fact.filter(quantity > 0),
            returns.select(join_keys).distinct(),
            join_keys,
            "left_semi",
        )
        .groupBy(join_keys)
        .agg(F.sum("quantity").alias("bought"))
    )
    return_kind = F.when(F.col("bought") + quantity >= 0, "return").otherwise(
        "unbacked return"
    )
    non_return_kind = (
        F.when((quantity > 0) & (price > 0), "purchase")
        .when((quantity == 0) | (price == 0), "zero")
        .otherwise("opposite signs")
    )
    return union_all(
        lookup_join(returns, purchase_totals, join_keys).select(
            *fact.columns, return_kind.alias("kind_of_sale")
        ),
        fact.filter(~is_return).select(
            *fact.columns, non_return_kind.alias("kind_of_sale")
        ),
    )


def extract_sale_features(sales: DataFrame, product_history: DataFrame) -> DataFrame:
    """Return each sale with its `FEATURES`. Deviations are log ratios, or null for a zero amount.

    Falls back to the median price paid for the product when no list price was in effect.
    """
    sales = sales.select(*_SALE_COLUMNS, "sold_local")
    log_units = F.ln(F.abs(F.col("quantity").cast("double")))
    log_amount = F.ln(F.abs("price"))

    def approx_median(value: Column) -> Column:
        return F.percentile_approx(value, 0.5, _MEDIAN_ACCURACY)

    status = F.min(F.when(F.isnull("valid_to"), "current").otherwise("retired"))
    statuses = product_history.groupBy("product_id").agg(status.alias("catalog_status"))
    product_medians = sales.groupBy("product_id").agg(
        approx_median(log_units).alias("usual_units"),
        approx_median(log_amount - log_units).alias("usual_price"),
    )
    customer_medians = sales.groupBy("customer_id").agg(
        approx_median(log_amount).alias("usual_spend")
    )

    baselines = {
        "customer_id": materialize_as_files(customer_medians),
        "product_id": materialize_as_files(
            product_medians.join(statuses, "product_id", "left")
        ),
    }
    with small_tasks(sales.sparkSession):
        enriched_sales = with_dimensions(materialize(_with_sale_kind(sales)), baselines)
    price_lookup = AsOfLookup(
        sales, product_history, "product_id", "sold_local", ["price"]
    )
    log_expected_price = F.coalesce(F.ln("listed.price"), "usual_price")
    return price_lookup.attach(enriched_sales, "listed").select(
        *_SALE_COLUMNS,
        (log_amount - log_units - log_expected_price).alias("unit_price"),
        (log_units - F.col("usual_units")).alias("amount_bought"),
        (log_amount - F.col("usual_spend")).alias("customer_spend"),
        "kind_of_sale",
        F.coalesce("catalog_status", F.lit("unknown")).alias("catalog_status"),
    )


def _compute_feature_scores(sale_features: DataFrame) -> dict[str, Column]:
    scores = {}
    tail_quantiles = sale_features.agg(
        *(
            F.percentile_approx(name, [_TAIL_FRACTION, 1 - _TAIL_FRACTION])
            for name in _MIN_SPREAD
        )
    )
    for (feature, min_spread), bounds in zip(
        _MIN_SPREAD.items(), tail_quantiles.first()
    ):
        low, high = bounds or (0, 0)
        deviation = F.zeroifnull(feature)
        spread = F.when(deviation > 0, max(high, min_spread)).otherwise(
            max(-low, min_spread)
        )
        scores[feature] = 2 * F.log1p((deviation / spread) ** 2)
    for feature in _CATEGORICAL_FEATURES:
        counts = dict(sale_features.groupBy(feature).count().collect())
        scores[feature] = F.lit(0.0)
        for category, count in counts.items():
            rarity = math.log(max(counts.values()) / count)
            scores[feature] = F.when(F.col(feature) == category, rarity).otherwise(
                scores[feature]
            )
    return scores


def score_sales(sales: DataFrame, product_history: DataFrame) -> DataFrame:
    """Return each sale with its `suspicion` score, `suspicion_rank` and top contributing feature.

    A sale with no anomalous features scores 0, and tied scores share a rank.
    """
    sale_features = extract_sale_features(sales, product_history)
    with small_tasks(sales.sparkSession):
        sale_features = materialize(sale_features)
    scores = _compute_feature_scores(sale_features)
    contributions = (
        F.struct(scores[name].alias("score"), F.lit(name).alias("trait"))
        for name in FEATURES
    )
    anomaly_score = F.col("suspicion")
    scored = sale_features.withColumn(
        "suspicion", F.round(sum(scores.values()), 6)
    ).withColumn(
        "main_reason", F.when(anomaly_score > 0, F.greatest(*contributions).trait)
    )
    score_counts = materialize(
        scored.groupBy(anomaly_score)
        .count()
        .withColumn("highest_first", -anomaly_score)
    )
    order = GroupOrder.of(score_counts, [], ["highest_first"])
    ranks = order.with_totals_before(score_counts, above=F.col("count"))
    # A sort-merge join would sort and spill all sales again.
    return lookup_join(scored, ranks.hint("shuffle_hash"), ["suspicion"]).select(
        *_SALE_COLUMNS,
        anomaly_score,
        (F.col("above") + 1).alias("suspicion_rank"),
        "main_reason",
    )
