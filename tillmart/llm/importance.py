"""Selecting documents that resemble a target corpus, by importance resampling.

Generative models over hashed unigrams and bigrams are fitted to the target and raw corpora. A
document's weight is its likelihood ratio under the two models. Taking the largest log weights after
adding Gumbel noise gives a weighted sample without replacement. The method follows Xie et al.,
"Data Selection for Language Models via Importance Resampling" (2023).
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.llm.columns import deterministic_uniform
from tillmart.llm.tasks import (
    SLICE_BYTES,
    WHITE_SPACE,
    map_batches,
    map_column,
    slice_batches,
    split_runs,
)
from tillmart.operators.ordered import GroupOrder
from tillmart.session import materialize_as_files, run_concurrently

BUCKETS = 10_000

# A token is a run of ASCII punctuation, or a run of other visible characters.
_BYTE_KINDS = np.ones(256, np.uint8)
_BYTE_KINDS[WHITE_SPACE] = 0
_BYTE_KINDS[list(string.punctuation.encode())] = 2

_PAIR_MIXER = np.uint64(0x9E3779B97F4A7C15)


def hashed_ngrams(
    texts: pa.Array, buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hash buckets of all lowercased unigrams and bigrams.

    Results are yielded chunk by chunk, and include bigrams that span a chunk boundary.
    """
    hashes = np.zeros(0, np.uint64)
    hash_rows = np.zeros(0, np.int64)
    for tokens, codes, rows in split_runs(
        pc.utf8_lower(texts), _BYTE_KINDS, SLICE_BYTES
    ):
        unigrams = np.fromiter(
            map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens)
        )[codes]
        hashes = np.append(hashes[-1:], unigrams)
        hash_rows = np.append(hash_rows[-1:], rows)
        is_same_row = hash_rows[1:] == hash_rows[:-1]
        bigrams = (hashes[:-1] * _PAIR_MIXER + hashes[1:])[is_same_row]
        features = (np.concatenate([unigrams, bigrams]) >> 32) * np.uint64(
            buckets
        ) >> 32
        yield np.concatenate([rows, hash_rows[1:][is_same_row]]), features.view(
            np.int64
        )


def count_ngrams(documents: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Count n-grams per bucket across all texts. Each task emits at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in slice_batches(batches, "text"):
            for _, features in hashed_ngrams(batch["text"], buckets):
                counts += np.bincount(features, minlength=buckets)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "count": counts[nonzero_buckets]}
        )

    partial_counts = map_batches(
        documents.select("text"), count_partition, "bucket long, count long"
    )
    counts = np.zeros(buckets)
    for bucket, total in partial_counts.groupBy("bucket").sum("count").collect():
        counts[bucket] = total
    return counts


def compute_log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Compute the log ratio of target probability to raw probability for each bucket.

    The target model is smoothed towards the raw model, so an empty target gives log ratios of 0.
    """
    raw_probs = (raw + 1) / (raw.sum() + len(raw))
    return np.log((target / raw_probs + len(raw)) / (target.sum() + len(raw)))


def compute_importance_weights(
    documents: DataFrame, log_ratios: np.ndarray
) -> DataFrame:
    """Compute `n_features` and `log_weight` for each document."""

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        counts = np.zeros(len(texts), np.int64)
        log_weights = np.zeros(len(texts))
        for rows, features in hashed_ngrams(texts, len(log_ratios)):
            counts += np.bincount(rows, minlength=len(texts))
            log_weights += np.bincount(rows, log_ratios[features], len(texts))
        return [counts, log_weights]

    texts = documents.select("doc_id", "text")
    return map_column(texts, "text", score_batch, "n_features long, log_weight double")


def gumbel_top_k(weighted: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add each row's `rank` in a weighted sample, and flag the top `k` rows as `selected`.

    Ranking is done in blocks, so `k` can be a large fraction of a large table.
    """
    noise = -F.log(-F.log(deterministic_uniform(seed, "doc_id")))
    perturbed = materialize_as_files(
        weighted.withColumn("delay", -(F.col("log_weight") + noise))
    )
    order = GroupOrder.of(perturbed, [], ["delay", "doc_id"])
    return order.with_totals_before(perturbed, ahead=F.lit(1)).select(
        *weighted.columns,
        (F.col("ahead") + 1).alias("rank"),
        (F.col("ahead") < k).alias("selected"),
    )


def resample(
    documents: DataFrame,
    target: DataFrame,
    k: int,
    buckets: int = BUCKETS,
    seed: int = 0,
) -> DataFrame:
    """Sample `k` documents so that the selection resembles the `target` corpus.

    Returns one row per input row: `doc_id`, `n_features`, `log_weight`, `rank` and `selected`.
    Texts are never truncated. Null or empty text has log weight 0, as does every text if `target`
    is empty. Ties are broken by ascending `doc_id`, nulls first, and duplicate rows get consecutive
    ranks. Other columns are ignored, and empty input returns no rows.
    """
    counts = run_concurrently(
        documents.sparkSession,
        lambda: count_ngrams(target, buckets),
        lambda: count_ngrams(documents, buckets),
    )
    return gumbel_top_k(
        compute_importance_weights(documents, compute_log_ratios(*counts)), k, seed
    )
