"""Identity resolution: find customer accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.functions.clock import local_date
from tillmart.functions.money import total
from tillmart.functions.text import fold
from tillmart.operators.components import connected_components
from tillmart.operators.joins import lookup_join
from tillmart.operators.near_match import pairs_within_one_edit
from tillmart.session import materialize


def identity_clusters(history: DataFrame, sales: DataFrame) -> DataFrame:
    """Assign each account to a cluster of accounts connected by shared email addresses.

    Edges link each account to the minimum customer id for each of its addresses rather than to
    every other account, so a placeholder address adds only one edge per account that uses it.
    """
    emails = history.select("customer_id", fold("email").alias("email")).filter(
        "email != ''"
    )
    shared_emails = (
        emails.groupBy("email")
        .agg(
            F.min("customer_id").alias("least"), F.max("customer_id").alias("greatest")
        )
        .filter(F.col("least") != F.col("greatest"))
    )
    edges = lookup_join(emails, shared_emails, ["email"], "inner").select(
        "customer_id", "least"
    )
    components = connected_components(edges).withColumnRenamed("node", "customer_id")
    customer_spend = sales.groupBy("customer_id").agg(total("price").alias("spend"))
    accounts = materialize(
        history.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .join(customer_spend, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("root", "customer_id").alias("cluster_id"),
            "spend",
        )
    )
    clusters = accounts.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"), total("spend").alias("cluster_spend")
    )
    return lookup_join(accounts, clusters, ["cluster_id"]).select(
        "customer_id", "cluster_id", "cluster_size", "cluster_spend"
    )


def duplicate_signups(customers: DataFrame) -> DataFrame:
    """Find customer pairs with the same registration date and names within edit distance 1."""
    signups = customers.filter(F.isnotnull("registration_date")).select(
        "customer_id",
        fold("name").alias("name"),
        local_date("registration_date").alias("registered_on"),
    )
    pairs = pairs_within_one_edit(signups, "customer_id", "name", "registered_on")
    return pairs.withColumnsRenamed({"id_a": "customer_a", "id_b": "customer_b"})
