"""Test importance resampling against reference n-gram models and held-out labels."""

import math
import re
import string
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import sort_rows, records, to_sorted_tuples
from tests.llm.corpus import make_document, random_text, table
from tests.llm.memory import within_memory
from tillmart.llm import importance, queries

BUCKETS = 97


def reference_features(text):
    punctuation = re.escape(string.punctuation)
    lowercased = "".join(character.lower()[0] for character in text or "")
    tokens = re.findall(rf"[{punctuation}]+|[^{punctuation}\x20\x09-\x0D]+", lowercased)
    unigram_hashes = [xxhash.xxh3_64_intdigest(token.encode()) for token in tokens]
    bigram_hashes = [
        (a * 0x9E3779B97F4A7C15 + b) % 2**64
        for a, b in zip(unigram_hashes, unigram_hashes[1:])
    ]
    return [(value >> 32) * BUCKETS >> 32 for value in unigram_hashes + bigram_hashes]


def test_weights_match_target_to_raw_likelihood_ratio(spark, odd_corpus, odd_table):
    target_docs = [make_document(1, random_text(11)), make_document(2, None)]
    raw_counts, target_counts = (
        Counter(bucket for row in rows for bucket in reference_features(row["text"]))
        for rows in (odd_corpus, target_docs)
    )

    def log_ratio(bucket):
        raw_prob = (raw_counts[bucket] + 1) / (raw_counts.total() + BUCKETS)
        return math.log(
            (target_counts[bucket] + BUCKETS * raw_prob)
            / (target_counts.total() + BUCKETS)
            / raw_prob
        )

    log_ratios = [log_ratio(bucket) for bucket in range(BUCKETS)]
    expected = sort_rows(
        (row["doc_id"], len(features), sum(log_ratios[bucket] for bucket in features))
        for row in odd_corpus
        for features in [reference_features(row["text"])]
    )
    result = to_sorted_tuples(
        importance.resample(odd_table, table(spark, target_docs), 5, BUCKETS)
    )
    assert [row[:2] for row in result] == [row[:2] for row in expected]
    assert [row[2] for row in result] == pytest.approx([row[2] for row in expected])
    assert sorted(row[3:] for row in result) == [
        (n, n <= 5) for n in range(1, len(result) + 1)
    ]


@given(
    st.lists(st.none() | st.text("aBé.- \n", max_size=30), max_size=6),
    st.integers(1, 12),
)
@settings(max_examples=300, deadline=None, database=None)
def test_ngrams_are_preserved_across_slice_boundaries(texts, slice_bytes):
    column = pa.array(["before", *texts, "after"])[1:-1]
    with patch.object(importance, "SLICE_BYTES", slice_bytes):
        actual = [
            pair
            for batch in importance.hashed_ngrams(column, BUCKETS)
            for pair in zip(*batch)
        ]
    expected = [
        (i, bucket)
        for i, text in enumerate(texts)
        for bucket in reference_features(text)
    ]
    assert sorted(actual) == sorted(expected)


def test_hashes_long_text_within_memory_limit():
    texts = pa.array(["some more words " * 2**21])
    with within_memory(64):
        ngram_count = sum(
            len(row_indices)
            for row_indices, _ in importance.hashed_ngrams(texts, BUCKETS)
        )
    assert ngram_count == 2 * 3 * 2**21 - 1


def test_samples_rows_in_proportion_to_weight(spark):
    is_high_weight = F.col("doc_id") % 2 == 0
    df = spark.range(40_000).toDF("doc_id")
    weighted_df = df.withColumn(
        "log_weight", F.when(is_high_weight, math.log(3)).otherwise(0.0)
    )
    selected_df = importance.gumbel_top_k(weighted_df, 1_000).filter("selected")
    high_weight_flags = [row["doc_id"] % 2 == 0 for row in records(selected_df)]
    assert len(high_weight_flags) == 1_000
    assert np.mean(high_weight_flags) == pytest.approx(0.75, abs=0.04)


def test_empty_target_gives_uniform_weights(odd_table, no_documents):
    weighted_rows = records(importance.resample(odd_table, no_documents, 3))
    assert {row["log_weight"] for row in weighted_rows} == {0}
    assert importance.resample(no_documents, no_documents, 3).isEmpty()


def test_resampling_prefers_high_quality_held_out_documents(spark, medium_tables):
    documents_df = queries.read_table(spark, medium_tables, "documents")
    labelled_df = documents_df.join(
        queries.read_table(spark, medium_tables, "labels"), "doc_id"
    )
    is_train = F.col("doc_id") % 2 == 0
    sample_df = importance.resample(
        documents_df, labelled_df.filter(is_train & (F.col("quality") == 1)), 850
    )
    held_out_df = sample_df.join(labelled_df.filter(~is_train), "doc_id")
    selection_rates = dict(
        held_out_df.groupBy("quality")
        .agg(F.avg(F.col("selected").cast("int")))
        .collect()
    )
    assert selection_rates[1] > 0.93
    assert selection_rates[0] < 0.15
