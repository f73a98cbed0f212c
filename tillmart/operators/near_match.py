"""Fuzzy matching of strings within edit distance 1, without a cross join.

Two strings are within one edit only if they become equal when at most one character is deleted
from each. Joining on these deletion variants finds every such pair with few false positives,
which a Levenshtein check then removes. For very long strings, multi-character segments are
deleted instead, to limit the number of variants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.operators.joins import lookup_join
from tillmart.session import materialize, shuffle_partitions

IDS_PER_BUCKET = 256
MAX_SEGMENTS = 128


def _hash_deletion_variants(
    text: str, scope: str, length_diff: int, max_pieces: int
) -> Column:
    """Hash the deletion variants of `text` for matching a string `length_diff` characters longer.

    The longer string of a pair determines the segments. The shorter one already lacks a character
    in the segment where the two differ, so one fewer is deleted from it.
    """
    length = F.greatest(F.length(text) + length_diff, F.lit(1))
    segment_length = F.ceil(length / max_pieces).cast("int")
    delete_length = segment_length - length_diff
    starts = F.sequence(
        F.lit(1), F.when(delete_length > 0, length).otherwise(1), segment_length
    )
    return F.transform(
        starts,
        lambda pos: F.xxhash64(scope, F.overlay(text, F.lit(""), pos, delete_length)),
    )


def pairs_within_one_edit(
    rows: DataFrame,
    id_column: str,
    text: str,
    scope: str,
    ids_per_bundle: int = IDS_PER_BUCKET,
    max_pieces: int = MAX_SEGMENTS,
) -> DataFrame:
    """Return all pairs `id_a` < `id_b` in the same `scope` with an edit `distance` of 0 or 1.

    IDs with the same text are matched in buckets of about `ids_per_bundle`, so a very common
    string is compared only once per bucket and its many pairs are spread across tasks. Neither
    the bucket size nor `max_pieces` affects the result.
    """
    hot_texts_df = (
        rows.groupBy(scope, text).count().filter(F.col("count") > ids_per_bundle)
    )
    salt = F.pmod(F.xxhash64(id_column), F.ceil(F.col("count") / ids_per_bundle))
    buckets_df = materialize(
        lookup_join(rows, hot_texts_df, [scope, text])
        .groupBy(scope, text, salt)
        .agg(F.min(id_column).alias("bundle"), F.collect_list(id_column).alias("ids"))
        .select("bundle", scope, text, "ids")
    )
    hashes = F.array_union(
        *(_hash_deletion_variants(text, scope, diff, max_pieces) for diff in (0, 1))
    )
    variants_df = buckets_df.select("bundle", F.explode(hashes).alias("variant"))
    bucket_pairs_df = (
        variants_df.toDF("bundle_a", "variant")
        .join(variants_df.toDF("bundle_b", "variant"), "variant")
        .filter(F.col("bundle_a") < F.col("bundle_b"))
        .select("bundle_a", "bundle_b")
        .distinct()
    )
    candidates_df = bucket_pairs_df.union(
        buckets_df.filter(F.size("ids") > 1).select("bundle", "bundle")
    )
    for side in "ab":
        side_df = buckets_df.toDF(
            *(f"{name}_{side}" for name in ("bundle", "scope", "text", "ids"))
        )
        candidates_df = lookup_join(candidates_df, side_df, [f"bundle_{side}"])

    return (
        candidates_df.withColumn("distance", F.levenshtein("text_a", "text_b", 1))
        .filter((F.col("distance") >= 0) & (F.col("scope_a") == F.col("scope_b")))
        .repartition(shuffle_partitions(rows.sparkSession), "bundle_a", "bundle_b")
        .withColumn("one", F.explode("ids_a"))
        .withColumn("other", F.explode("ids_b"))
        .filter(
            (F.col("bundle_a") != F.col("bundle_b")) | (F.col("one") < F.col("other"))
        )
        .select(
            F.least("one", "other").alias("id_a"),
            F.greatest("one", "other").alias("id_b"),
            F.col("scope_a").alias(scope),
            "distance",
        )
    )
