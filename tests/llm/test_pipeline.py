"""Test the five pipeline stages on a corpus with known cases. All addresses are synthetic."""

import hashlib
import re
from collections import Counter

import pytest

import corpus_pipeline
from tests.compare import records, to_sorted_tuples
from tests.interference import session_settings
from tests.llm.corpus import make_document, random_text, table, split_words
from tillmart.llm import bpe, queries
from tillmart.operators import joins
from tillmart.session import materialize_as_files

CLEAN_DOCS = [
    make_document(n, random_text(n), source=f"source{n % 3}")
    for n in range(1_000, 1_300)
]
LOW_QUALITY_DOCS = [
    make_document(n, random_text(n).replace(" ", "### ")) for n in range(2_000, 2_020)
]
DUPLICATE_DOCS = [
    make_document(3_000, CLEAN_DOCS[0]["text"]),
    make_document(3_001, CLEAN_DOCS[1]["text"].upper() + "\n"),
]
PII_DOC_PREFIX = f"{random_text(4_000)}\n{'-' * 100}\n"
PII_DOC = make_document(4_000, f"{PII_DOC_PREFIX}Zyxwv, pat@example.org", source="tiny")


def redact_unique_terms(text, other_texts):
    """Generalise or redact terms that do not appear in `other_texts`.

    With about 300 documents, an identifier that occurs once is disclosed only by term forms
    unique to its document.
    """

    def generalise(term):
        return f"{term[: min(len(term) // 2, 3)].lower()}*"

    def sanitise_match(match):
        return next(
            (f for f in (match[0], generalise(match[0])) if f.lower() in safe_forms),
            "[REMOVED]",
        )

    terms = {
        term.lower() for other in other_texts for term in re.findall(r"[^\W_]+", other)
    }
    safe_forms = terms | set(map(generalise, terms))
    return re.sub(r"[^\W_]+", sanitise_match, text)


def write_inputs(spark, input_dir, documents, label_rows):
    documents.write.parquet(str(input_dir / "documents.parquet"))
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int")
    labels.coalesce(1).write.parquet(str(input_dir / "labels.parquet"))
    return str(input_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, odd_corpus):
    documents = table(
        spark,
        [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *DUPLICATE_DOCS, PII_DOC, *odd_corpus],
        clashing=True,
    )
    label_rows = [(row["doc_id"], 1) for row in CLEAN_DOCS] + [
        (row["doc_id"], 0) for row in LOW_QUALITY_DOCS[:10]
    ]
    return write_inputs(spark, tmp_path_factory.mktemp("corpus"), documents, label_rows)


def test_each_stage_produces_expected_output(spark, folder):
    docs = queries.read_table(spark, folder, "documents")
    results = []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize_as_files(stage(spark, docs, folder))
        results.append(records(docs))
    filtered, deduplicated, sanitised, mixed, encoded = results

    def get_ids(rows):
        return {row["doc_id"] for row in rows}

    assert get_ids(filtered) == get_ids([*CLEAN_DOCS, *DUPLICATE_DOCS, PII_DOC]) | {
        None,
        -1,
        7,
        11,
        12,
    }
    assert get_ids(deduplicated) == get_ids(filtered) - get_ids(DUPLICATE_DOCS) - {12}
    other_texts = [
        row["text"] for row in deduplicated if row["doc_id"] != PII_DOC["doc_id"]
    ]
    masked = f"{redact_unique_terms(PII_DOC_PREFIX, other_texts)}[REMOVED], [EMAIL]"
    changed = [
        (row["text"], row["n_chars"]) for row in sanitised if row not in deduplicated
    ]
    assert changed == [(masked, len(masked))]
    assert len(sanitised) == len(deduplicated)
    assert all(row in sanitised for row in mixed)
    assert [row["text"] for row in mixed].count(masked) == 3

    tokenizer = bpe.ByteTokenizer(queries.tokenizer_path(queries.BYTE_TOKENIZER_FILE))
    decoded = [tokenizer.decode(row["token_ids"]) for row in encoded]
    assert sorted(decoded) == sorted(row["text"] for row in mixed)
    assert sorted(row["sequence"] for row in encoded) == list(range(len(mixed)))
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in decoded]
    assert digests == [row["decoded_sha256"] for row in encoded]


@pytest.mark.parametrize(
    "job",
    [corpus_pipeline.run, queries.importance_sample, queries.language_predictions],
)
def test_result_is_unchanged_without_broadcast_joins(spark, folder, monkeypatch, job):
    expected = to_sorted_tuples(job(spark, folder))
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "7",
    }
    with session_settings(spark, shuffle_join_conf):
        assert to_sorted_tuples(job(spark, folder)) == expected


@pytest.mark.parametrize(
    ("name", "count"),
    [
        ("quality_rules", 8),
        ("near_duplicates", 12),
        ("personal_data", 17),
        ("token_ids", 17),
    ],
)
def test_stage_handles_edge_case_documents_in_isolation(
    spark, folder, odd_table, name, count
):
    assert (
        len(records(dict(corpus_pipeline.STAGES)[name](spark, odd_table, folder)))
        == count
    )


def test_source_mix_excludes_documents_without_words(spark, folder, odd_table):
    input_counts = Counter(to_sorted_tuples(odd_table))
    mixed_counts = Counter(
        to_sorted_tuples(corpus_pipeline.mix_sources(spark, odd_table, folder))
    )
    assert mixed_counts and all(
        split_words(row[1]) and count <= 3 * input_counts[row]
        for row, count in mixed_counts.items()
    )


def test_queries_handle_corpus_with_only_null_or_empty_text(spark, tmp_path):
    blank_docs = table(
        spark, [make_document(1, None, None, None), make_document(2, "")]
    )
    input_dir = write_inputs(spark, tmp_path, blank_docs, [(1, 1), (2, None)])
    per_document_queries = (
        queries.importance_sample,
        queries.language_predictions,
        queries.token_counts,
        queries.source_mix,
        queries.token_digests,
        queries.near_duplicates,
        queries.quality_verdicts,
        queries.personal_data,
    )
    for query in per_document_queries:
        assert [row[0] for row in to_sorted_tuples(query(spark, input_dir))] == [1, 2]


def test_pipeline_handles_empty_corpus(spark, tmp_path, no_documents):
    assert corpus_pipeline.run(
        spark, write_inputs(spark, tmp_path, no_documents, [])
    ).isEmpty()
