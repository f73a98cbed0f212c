"""Test source targets against a water-filling reference, and mix order against the schedules."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import sort_rows, records, to_sorted_tuples
from tests.llm.corpus import make_document, random_text, table, split_words
from tillmart.llm import queries
from tillmart.llm.curriculum import Curriculum
from tillmart.llm.documents import with_file_order_sequence


def schedules(spark, weights):
    return spark.createDataFrame(
        list(weights.items()), "source string, weights array<double>"
    )


def reference_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sources)}
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        level = (sum(source_sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            s: 3 * source_sizes[s]
            for s in uncapped
            if level * uncapped[s] > 3 * source_sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: level * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_sampled_sizes_approximate_capped_and_redistributed_targets(spark):
    doc_counts = {"Z": 900, "a": 2, "b": 70, "c": 40, "é": 200, None: 60}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        make_document(n, random_text(n, 1 + n % 37), source=source)
        for n, source in enumerate(sources)
    ]
    rows.append(make_document(len(rows), "", source="hollow"))
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        source_sizes[row["source"]] += len(split_words(row["text"]))
    targets = reference_targets(source_sizes)
    assert sum(targets[source] == 3 * size for source, size in source_sizes.items()) > 2

    documents_df = table(spark, rows)
    curriculum = Curriculum(queries.rotating_schedules(documents_df))
    plan = records(curriculum.plan(documents_df))
    for entry in plan:
        row = rows[entry["doc_id"]]
        assert entry["size"] == len(split_words(row["text"]))
        assert entry["source_size"] == source_sizes[row["source"]]
        assert entry["target"] == pytest.approx(targets[row["source"]])
        assert entry["taken"] in [repeats * entry["size"] for repeats in range(4)]
        sampled_sizes[row["source"]] += entry["taken"]
    assert len(plan) == len(rows)
    assert dict(sampled_sizes) == pytest.approx(targets, abs=5)
    assert records(curriculum.plan(documents_df.repartition(7))) == plan


@pytest.mark.parametrize(
    ("early", "late", "shares"),
    [
        ([1.0, 0.0], [0.0, 1.0], [1 / 8, 3 / 8, 5 / 8, 7 / 8]),
        ([2.0, 2.0, 0.0], [0.0, 0.0, 2.0], [0, 0, 1 / 4, 3 / 4]),
    ],
)
def test_source_shares_match_schedule_in_each_training_quarter(
    spark, early, late, shares
):
    rows = [
        make_document(n, random_text(n, 10), source=("early", "late")[n % 4 == 0])
        for n in range(800)
    ]
    documents_df = table(spark, rows)
    curriculum = Curriculum(schedules(spark, {"early": early, "late": late}))
    source_order = [row["source"] for row in records(curriculum.arrange(documents_df))]
    actual_shares = [
        source_order[start : start + 200].count("late") / 200
        for start in range(0, 800, 200)
    ]
    assert actual_shares == pytest.approx(shares, abs=0.01)

    positions = sorted(
        pos
        for row in records(curriculum.plan(documents_df))
        for pos in row["positions"]
    )
    assert positions == pytest.approx([10 * i + 5 for i in range(800)], abs=10)


def test_mix_matches_plan_for_edge_case_documents(spark, odd_corpus, odd_table):
    weights = {"web": [1.0, 2.0], None: [1.0, 1.0], "absent": [5.0, 5.0]}
    curriculum = Curriculum(schedules(spark, weights))
    plan = records(curriculum.plan(odd_table))
    expected_sizes = (
        (row["doc_id"], len(split_words(row["text"]))) for row in odd_corpus
    )
    assert sort_rows((row["doc_id"], row["size"]) for row in plan) == sort_rows(
        expected_sizes
    )

    mixed_df = curriculum.arrange(odd_table)
    eligible_rows = [
        row
        for row in odd_corpus
        if split_words(row["text"]) and row["source"] != "books"
    ]
    assert mixed_df.columns == odd_table.columns
    assert [row[:5] for row in to_sorted_tuples(mixed_df)] == sort_rows(
        tuple(row.values()) for row in eligible_rows * 3
    )
    assert sum(len(row["positions"]) for row in plan) == 3 * len(eligible_rows)


def test_sequence_recovers_row_order_from_parquet(spark, tmp_path):
    rows = [make_document(n, random_text(n, 1 + n)) for n in range(60)]
    documents_df = table(spark, rows, clashing=True).withColumn(
        "_metadata", F.lit("extra")
    )
    sorted_df = documents_df.repartitionByRange(5, "doc_id").sortWithinPartitions(
        "doc_id"
    )
    sorted_df.write.parquet(str(tmp_path / "mix"))
    sequenced_df = with_file_order_sequence(spark.read.parquet(str(tmp_path / "mix")))
    assert to_sorted_tuples(sequenced_df.drop("text")) == [(n, n) for n in range(60)]
    assert {
        row["sequence"] for row in records(with_file_order_sequence(documents_df))
    } == {None}


def test_empty_input_returns_empty_plan(no_documents):
    assert (
        Curriculum(queries.rotating_schedules(no_documents))
        .plan(no_documents)
        .isEmpty()
    )


@pytest.mark.parametrize(
    "other", [[1.0], [1.0, -1.0], [1.0, None], [1.0, 1.0, 1.0], None]
)
def test_rejects_invalid_schedules(spark, no_documents, other):
    with pytest.raises(ValueError, match="schedules"):
        Curriculum(schedules(spark, {"web": [1.0, 1.0], "books": other})).plan(
            no_documents
        )
