"""Test SimHash fingerprints, near-duplicate pairs and clusters against a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.compare import sort_rows, records, to_sorted_tuples
from tests.llm.corpus import make_document, random_text, table, split_words
from tests.llm.memory import within_memory
from tillmart.llm import queries, simhash, tasks
from tillmart.llm.documents import row_key, attach_document
from tillmart.session import materialize_as_files


def reference_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    majority_bits = (
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    )
    return sum(is_set << bit for bit, is_set in enumerate(majority_bits))


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_duplicate_clusters(rows):
    fingerprints = [reference_simhash(row["text"]) for row in rows]
    clusters = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if hamming_distance(fingerprints[i], fingerprints[j]) <= 2:
            clusters = [
                clusters[i] if cluster == clusters[j] else cluster
                for cluster in clusters
            ]
    for row, fingerprint, cluster in zip(rows, fingerprints, clusters):
        member_ids = {
            other["doc_id"]
            for other, other_cluster in zip(rows, clusters)
            if other_cluster == cluster
        } - {None}
        yield row["doc_id"], fingerprint, min(member_ids, default=None)


@pytest.mark.parametrize("stretch_length", [1, 4, 25])
def test_fingerprint_is_independent_of_chunk_size(monkeypatch, stretch_length):
    monkeypatch.setattr(tasks, "STRETCH_LENGTH", stretch_length)
    rng = random.Random(0)
    for _ in range(500):
        text = "".join(rng.choices("aBÉ\x85  \n\v", k=rng.randrange(60)))
        assert simhash.fingerprint(text.encode(), 3) == reference_simhash(
            text
        ).to_bytes(8, "little")


def test_fingerprints_large_text_within_memory_limit():
    text = random_text(0, 1_000).encode() * 500
    with within_memory(megabytes=20):
        simhash.fingerprint(text, 3)


@pytest.mark.parametrize(
    ("max_distance", "segments", "bucket_limit"),
    [(2, 2, 4_096), (2, 2, 3), (0, 2, 4_096), (3, 2, 8), (5, 3, 4_096)],
)
def test_finds_all_near_duplicate_pairs_even_in_oversized_buckets(
    spark, max_distance, segments, bucket_limit
):
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1, 2**63, rng.getrandbits(64)]
    while len(fingerprints) < 400:
        fingerprints.append(
            rng.choice(fingerprints) ^ 1 << rng.randrange(64) ^ rng.randint(0, 1) << 63
        )
    signed = {value - 2 * (value & 2**63) for value in fingerprints}
    df = spark.createDataFrame([(value,) for value in signed], "fingerprint long")
    result = to_sorted_tuples(
        simhash.find_near_duplicate_pairs(df, max_distance, segments, bucket_limit)
    )
    expected = (
        pair
        for pair in combinations(signed, 2)
        if hamming_distance(*pair) <= max_distance
    )
    assert set(map(frozenset, result)) == set(map(frozenset, expected))


def test_edge_case_clusters_match_reference(odd_corpus, odd_table, no_documents):
    result = to_sorted_tuples(simhash.cluster_near_duplicates(odd_table))
    unsigned = (
        (doc_id, fingerprint % 2**64, cluster_id)
        for doc_id, fingerprint, cluster_id in result
    )
    assert sort_rows(unsigned) == sort_rows(reference_duplicate_clusters(odd_corpus))
    assert simhash.cluster_near_duplicates(no_documents).isEmpty()


def test_clusters_near_duplicates_transitively(spark):
    words = split_words(random_text(0, 3_000))
    rows = [
        make_document(100 - offset, " ".join(words[offset:])) for offset in range(80)
    ]
    expected = sort_rows(reference_duplicate_clusters(rows))
    assert any(
        a[2] == b[2] and hamming_distance(a[1], b[1]) > 2
        for a, b in combinations(expected, 2)
    )
    result = to_sorted_tuples(simhash.cluster_near_duplicates(table(spark, rows)))
    assert [row[::2] for row in result] == [row[::2] for row in expected]


def test_deduplication_keeps_one_row_per_cluster(odd_table):
    deduplicated = simhash.drop_near_duplicates(odd_table)
    assert deduplicated.columns == odd_table.columns
    ids = [doc_id for doc_id, *_ in to_sorted_tuples(deduplicated)]
    assert ids == [None, -1, 1, 4, 5, 6, 7, 8, 9, 10, 11, 11]


def test_attach_document_shuffles_each_join_side_once(spark, small_tables, capsys):
    documents = queries.read_table(spark, small_tables, "documents")
    join_keys = materialize_as_files(documents.select(row_key("text")))
    attach_document(join_keys.hint("merge"), documents, row_key("text")).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_sample_corpus_clusters_match_reference(spark, small_tables):
    rows = records(queries.read_table(spark, small_tables, "documents"))
    expected = [
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in reference_duplicate_clusters(rows)
    ]
    assert any(doc_id != cluster_id for doc_id, _, cluster_id in expected)
    assert to_sorted_tuples(queries.near_duplicates(spark, small_tables)) == sort_rows(
        expected
    )
