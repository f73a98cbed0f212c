"""Suggest a product's category from the words in its name using naive Bayes.

The model consists only of counts, so each product's contribution can be subtracted when scoring it.
This is exact leave-one-out: a mislabelled product's own label cannot leak into its prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmart.functions.text import fold
from tillmart.models.metrics import report_metrics
from tillmart.operators.joins import lookup_join
from tillmart.session import materialize
from tillmart.storage.warehouse import Warehouse

# Placeholder for products that have not been categorised yet.
UNSORTED_CATEGORY = "Unsorted"

# Pseudo-count of products added for each word, distributed according to the category priors.
_SMOOTHING = 2.0


def suggest_categories(products: DataFrame) -> DataFrame:
    """Return a `suggested_category` and `confidence` per product. Scans the input several times."""
    # Add an empty token to every name, so that its counts give the category sizes.
    words = F.array_union(
        F.split(fold("product_name"), r"[^\p{L}\p{M}\p{N}]+"), F.lit([""])
    )
    product_words = products.select(
        "product_id", "category", F.explode(words).alias("word")
    )
    is_labelled = F.col("category") != UNSORTED_CATEGORY
    counts = materialize(
        product_words.filter(is_labelled)
        .groupBy("word", F.col("category").alias("candidate"))
        .count()
    )
    sizes = counts.filter(F.col("word") == "").select(
        "candidate", F.col("count").alias("size")
    )

    self_count = (F.col("candidate") == F.col("category")).cast("int")
    train_size = products.filter(is_labelled).count() - is_labelled.cast("int")
    prior = (F.col("size") - self_count) / train_size
    word_score = F.log1p((F.col("count") - self_count) / (_SMOOTHING * prior))
    best_score = F.max("score").over(Window.partitionBy("product_id"))
    suggestions = (
        lookup_join(
            product_words, lookup_join(counts, sizes, ["candidate"]), ["word"], "inner"
        )
        .filter(F.col("count") > self_count)
        .groupBy("product_id", "candidate")
        .agg(
            F.sum(F.when(F.col("word") == "", F.ln(prior)).otherwise(word_score)).alias(
                "score"
            )
        )
        .withColumn("odds", F.exp(F.col("score") - best_score))
        .groupBy("product_id")
        .agg(
            F.max(F.struct("score", "candidate")).candidate.alias("suggested_category"),
            (1 / F.sum("odds")).alias("confidence"),
        )
    )
    return products.select("product_id", "category").join(
        suggestions, "product_id", "left"
    )


def suggest_and_report(warehouse: Warehouse, products: DataFrame) -> DataFrame:
    """Suggest categories and report label agreement against a majority-class baseline."""
    suggestions = materialize(suggest_categories(materialize(products)))
    matches_label = F.col("suggested_category") == F.col("category")
    agreement_rates = (
        suggestions.filter(F.col("category") != UNSORTED_CATEGORY)
        .groupBy("category")
        .agg(F.count("*").alias("size"), F.count_if(matches_label).alias("agreeing"))
        .agg(F.sum("agreeing") / F.sum("size"), F.max("size") / F.sum("size"))
        .first()
    )
    report_metrics(warehouse, "category_suggestions", {"agreement": agreement_rates})
    return suggestions
