"""Models outperform their baselines on held-out sales without data leakage."""

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from tests.builders import ProductVersion, StoreSale, frame, write_tables
from tests.compare import assert_matches_sql, column, run_sql, to_sorted_tuples
from tillmart.models import categories, queries, segments, suspicion
from tillmart.models.queries import LAST_QUARTER
from tillmart.operators.sales import union_channels
from tillmart.reports.sql import BUYING_HABITS
from tillmart.schemas import OFFLINE_SALES, ONLINE_SALES, PRODUCT_HISTORY
from tillmart.sources.inputs import Inputs
from tillmart.sources.sql import SALES


def split_purchases_by_period(folder):
    """Split each customer's products into train (before LAST_QUARTER) and holdout sets."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    query = f"""WITH {SALES}
        SELECT DISTINCT customer_id, product_id, order_date < '{LAST_QUARTER}'
        FROM dated WHERE quantity > 0"""
    for customer, product, is_train in to_sorted_tuples(run_sql(folder, query)):
        (train if is_train else holdout)[customer].add(product)
    return train, holdout


def popularity_baseline(purchases, top_k):
    buyer_counts = Counter(
        product for products in purchases.values() for product in products
    )
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    return {
        customer: {
            product: buyer_counts[product]
            for product in islice((p for p in ranking if p not in purchased), top_k)
        }
        for customer, purchased in purchases.items()
    }


def offers_by_customer(df):
    offers = defaultdict(dict)
    for customer, rank, product, score in to_sorted_tuples(df):
        assert score <= min(offers[customer].values(), default=score) and np.isfinite(
            score
        )
        offers[customer][product] = score
        assert rank == len(offers[customer])
    return offers


@pytest.mark.parametrize("tables", ["small_tables", "medium_tables", "large_tables"])
def test_segments_have_lower_inertia_than_feature_quintiles(
    spark, warehouse, request, tables
):
    folder = request.getfixturevalue(tables)
    result = queries.customer_segments(spark, folder, warehouse.root)
    assert_matches_sql(
        result.drop("segment"), folder, f"WITH {SALES}, {BUYING_HABITS} FROM habits"
    )

    pdf = result.toPandas()
    spend = pdf.spend.astype(float).clip(lower=0)
    features = np.column_stack(
        [pdf.recency_days, np.log(pdf.purchase_days), np.log1p(spend)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_inertia(groups):
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    assert set(pdf.segment) == set(range(5))
    clusters = [features[pdf.segment == segment] for segment in range(5)]
    distances = [
        ((features - cluster.mean(axis=0)) ** 2).sum(axis=1) for cluster in clusters
    ]
    assert np.mean(np.argmin(distances, axis=0) == pdf.segment) >= 0.9
    for feature in features.T:
        assert compute_inertia(clusters) < compute_inertia(
            np.array_split(features[np.argsort(feature)], 5)
        )

    subset_df = result.where("segment = 3").drop("segment")
    reassigned_df = segments.assign_segments(
        subset_df, warehouse.read(segments.SEGMENT_MODEL)
    )
    assert set(column(reassigned_df, "segment")) == {3}


@pytest.mark.parametrize("kinds", [1, 3])
def test_assigns_one_segment_per_profile_when_fewer_profiles_than_segments(
    warehouse, kinds
):
    rows = [(f"C{i}", 0, 1, 100 * (i % kinds)) for i in range(9)]
    features_df = frame(
        "customer_id string, recency_days int, purchase_days int, spend int", rows
    )
    assigned = segments.assign_segments(
        features_df, segments.train_segment_model(warehouse, features_df)
    )
    assert to_sorted_tuples(assigned) == [
        (*row, i % kinds) for i, row in enumerate(rows)
    ]


def test_category_suggestion_ignores_own_label_and_is_case_insensitive():
    others = [
        ("Green tea", "Drinks"),
        ("Black tea", "Drinks"),
        ("Cat food", "Pets"),
        ("", "Pets"),
    ]

    def predict_category(*product):
        rows = [(str(i), *row) for i, row in enumerate([product, *others])]
        catalog = frame("product_id string, product_name string, category string", rows)
        return to_sorted_tuples(categories.suggest_categories(catalog))[0][2:]

    category, confidence = predict_category("Mint tea", categories.UNSORTED_CATEGORY)
    assert category == "Drinks"
    for label in ("Pets", "Drinks", "Only this one"):
        assert predict_category("MINT TEA", label) == (
            category,
            pytest.approx(confidence),
        )


def test_injected_anomalies_rank_as_most_suspicious():
    # These fraud and error cases are synthetic.
    anomalies = [
        StoreSale("overpriced", price=1_000),
        StoreSale("bulk", quantity=300, price=3_000, transaction_date=None),
        StoreSale("never bought", customer_id="C2", quantity=-1, price=-10),
        StoreSale("unlisted", product_id="P9", transaction_date=date(2024, 1, 1)),
    ]
    store_sales = frame(
        OFFLINE_SALES, [*anomalies, *(StoreSale(f"T{n}") for n in range(200))]
    )
    sales = union_channels(frame(ONLINE_SALES, []), store_sales)
    scored = suspicion.score_sales(
        sales, frame(PRODUCT_HISTORY, [ProductVersion("r1")])
    )
    assert Counter(column(scored, "suspicion_rank")) == {1: 1, 2: 1, 3: 2, 5: 200}
    assert to_sorted_tuples(
        scored.where("suspicion > 0").select("order_id", "main_reason")
    ) == [
        ("bulk", "amount_bought"),
        ("never bought", "kind_of_sale"),
        ("overpriced", "unit_price"),
        ("unlisted", "catalog_status"),
    ]


def test_mild_anomalies_rank_above_normal_sales(spark, medium_tables, tmp_path):
    inputs = Inputs(spark, medium_tables)
    tables = {
        spec: to_sorted_tuples(inputs.read(spec))
        for spec in (ONLINE_SALES, OFFLINE_SALES, PRODUCT_HISTORY)
    }
    baseline_df = queries.score_suspicious_sales(spark, medium_tables)
    template_id = (
        baseline_df.orderBy("transaction_type", "suspicion", "order_id")
        .first()
        .order_id
    )
    sale = next(
        StoreSale(*row) for row in tables[OFFLINE_SALES] if row[0] == template_id
    )
    # These anomalies are synthetic.
    anomalies = {
        "surcharged": {"price": round(sale.price * Decimal("1.5"), 2)},
        "bulk": {"quantity": sale.quantity * 60, "price": sale.price * 60},
        "giveaway": {"price": round(sale.price / 20, 2)},
    }
    tables[OFFLINE_SALES] += [
        sale._replace(transaction_id=name, **anomalies[name]) for name in anomalies
    ]
    scored = queries.score_suspicious_sales(
        spark, write_tables(tmp_path, tables)
    ).toPandas()
    scored_anomalies = scored.set_index("order_id").loc[list(anomalies)]
    assert list(scored_anomalies.main_reason) == [
        "unit_price",
        "amount_bought",
        "unit_price",
    ]
    assert scored_anomalies.suspicion_rank.max() < len(scored) / 200
    assert scored.suspicion.nunique() > len(scored) / 4
