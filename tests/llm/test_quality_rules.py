"""Test text statistics and p-values against plain Python, and the risk bound on held-out data."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.compare import sort_rows, records, to_sorted_tuples
from tests.interference import session_settings
from tests.llm.corpus import make_document, random_text, table, split_words
from tillmart.llm import queries
from tillmart.llm.binomial import lower_tail_p_value
from tillmart.llm.quality_rules import QualityFilter, Rule
from tillmart.operators import joins
from tillmart.session import materialize_as_files

SYMBOLS_RULE = Rule("symbols", "n_symbols", range(100))


def statistics(row):
    words = split_words(row["text"])
    text = row["text"] or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return (
        row["doc_id"],
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def binomial_cdf(successes, trials, rate):
    rate = Fraction(rate).limit_denominator()
    terms = (
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(successes + 1)
    )
    return float(sum(terms))


def make_labels_df(spark, label_rows):
    return spark.createDataFrame(label_rows, "doc_id long, quality int")


def make_document_with_symbols(doc_id, n_symbols, lang):
    return make_document(doc_id, random_text(doc_id, 60) + "#" * n_symbols, lang)


def test_edge_case_statistics_match_reference(spark, odd_corpus):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("ab# \n\r", k=size)) for size in range(0, 400, 7)
    ]
    half_repeated = [
        f"{random_text(1, 13)} {random_text(1, 13)} {random_text(2, size)}"
        for size in (23, 24, 25, 26)
    ]
    rows = odd_corpus + [
        make_document(100, text) for text in random_texts + half_repeated
    ]
    verdicts = QualityFilter().judge(
        table(spark, rows, clashing=True), make_labels_df(spark, [])
    )
    expected = ((*row, not row[-1], []) for row in map(statistics, rows))
    assert to_sorted_tuples(verdicts) == sort_rows(expected)


def test_p_values_match_exact_binomial_tail(spark):
    cases = [(0, 1, 0.5), (0, 59, 0.05), (3, 20, 0.3), (20, 21, 0.99)]
    cases += [(21, 900, 0.05), (470, 2_000, 0.25)]
    df = spark.createDataFrame(
        [*cases, (0, 0, 0.1), (5, 10, 0.1)], "k long, n long, p double"
    )
    p_values = df.select(lower_tail_p_value(*map(F.col, "knp"))).collect()
    expected = [binomial_cdf(*case) for case in cases] + [1, 1]
    assert [value for (value,) in p_values] == pytest.approx(expected, rel=1e-9)


def test_calibration_selects_best_cutoff_passing_corrected_test_per_stratum(spark):
    # High-quality documents have symbol counts uniform over 0-99. Low-quality counts are set so
    # that stricter cutoffs reject more of them.
    stratum_sizes = {"en": 1_000, None: 200, "rare": 20}
    rows, label_rows = [], []
    for lang, size in stratum_sizes.items():
        samples = [(n % 100, 1) for n in range(size)] + [
            (80 + n % 20, 0) for n in range(size // 2)
        ]
        for n_symbols, quality in samples:
            label_rows.append((len(rows), quality))
            rows.append(make_document_with_symbols(len(rows), n_symbols, lang))

    rules = [SYMBOLS_RULE, Rule("idle", "n_dup_lines", [5])]
    quality = QualityFilter(risk=0.2, confidence=0.9, rules=rules)
    cutoffs = quality.calibrate(
        quality.measure(table(spark, rows)), make_labels_df(spark, label_rows)
    )

    def find_strictest_cutoff(size):
        false_rejects = {
            cutoff: (99 - cutoff) * size // 100 for cutoff in range(85, 100)
        }
        return min(
            cutoff
            for cutoff in false_rejects
            if binomial_cdf(false_rejects[cutoff], size, 0.1) <= 0.1 / 2 / 3
        )

    assert {(row.stratum.lang, row.rule): row.cutoff for row in cutoffs.collect()} == {
        ("en", "symbols"): find_strictest_cutoff(1_000),
        (None, "symbols"): find_strictest_cutoff(200),
    }
    assert find_strictest_cutoff(1_000) < find_strictest_cutoff(200)


def test_drops_unlabelled_low_quality_documents_and_keeps_scores_at_cutoff(spark):
    labelled = [
        make_document_with_symbols(n, 10 if n < 100 else 11, "en") for n in range(120)
    ]
    unlabelled = [
        make_document_with_symbols(n, n_symbols, "en")
        for n, n_symbols in [(200, 10), (201, 11), (None, 50)]
    ]
    label_rows = [(n, int(n < 100)) for n in range(120)] + [
        (None, 1),
        (201, None),
        (119, 1),
    ]
    documents = table(spark, labelled + unlabelled * 2, clashing=True)
    filtered = QualityFilter(rules=[SYMBOLS_RULE]).keep(
        documents, make_labels_df(spark, label_rows)
    )
    assert filtered.columns == documents.columns
    assert [row[0] for row in to_sorted_tuples(filtered)] == [*range(100), 200, 200]


def test_filter_does_not_shuffle_text_above_broadcast_limit(spark, monkeypatch, capsys):
    rows = [make_document_with_symbols(n, 10 + n % 2, "en") for n in range(400)]
    documents = materialize_as_files(table(spark, rows))
    labels = make_labels_df(spark, [(n, 1 - n % 2) for n in range(300)])
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 500)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered = QualityFilter(rules=[SYMBOLS_RULE]).keep(documents, labels)
        assert [row[0] for row in to_sorted_tuples(filtered)] == list(range(0, 400, 2))
        filtered.explain()
    assert "partitioning" not in capsys.readouterr().out


def test_empty_input_returns_no_verdicts(spark, no_documents):
    assert (
        QualityFilter().judge(no_documents, make_labels_df(spark, [(1, 1)])).isEmpty()
    )


def test_sample_corpus_statistics_match_reference(spark, small_tables):
    rows = records(queries.read_table(spark, small_tables, "documents"))
    verdicts = to_sorted_tuples(queries.quality_verdicts(spark, small_tables))
    assert [row[:7] for row in verdicts] == sort_rows(map(statistics, rows))


def test_keeps_high_quality_and_drops_low_quality_on_holdout_set(spark, large_tables):
    labels = queries.read_table(spark, large_tables, "labels")
    is_calibration = F.col("doc_id") % 4 != 0
    documents = queries.read_table(spark, large_tables, "documents").repartition(4)
    verdicts = (
        QualityFilter()
        .judge(documents, labels.filter(is_calibration))
        .filter("not base_failed")
    )
    holdout = verdicts.join(labels.filter(~is_calibration), "doc_id")
    pass_rates = dict(
        holdout.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99
    assert pass_rates[0] < 0.02
