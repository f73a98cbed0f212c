"""Test PII detection against reference regexes and disclosure risk against brute-force counts.

All names, addresses and numbers are synthetic.
"""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import product

import pytest

from tests.compare import sort_rows, records, to_sorted_tuples
from tests.llm.corpus import make_document, random_text, table
from tillmart.llm import queries
from tillmart.llm.disclosure import Sanitiser


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return sum(sum(divmod(term, 10)) for term in weighted) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 16 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_identifiers_reference(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def sanitise_texts(spark, texts, **settings):
    documents = table(
        spark, (make_document(*id_and_text) for id_and_text in enumerate(texts))
    )
    return [
        row[1] for row in to_sorted_tuples(Sanitiser(**settings).sanitise(documents))
    ]


def test_identifier_spans_match_reference_detectors(spark):
    rng = random.Random(0)
    fragments = [
        *"0159..--  @+_()a\n\N{BLOSSOM}é",
        *(
            "a@b.c",
            "10.0.0.1",
            "256",
            "0.00.000.0255",
            "4111111111111111",
            "4111 1111-1111 1111",
        ),
        *("+1 (555) 010-9999", "+12345678", "0000000000000000", "99999999999.1.1.1"),
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(1_500)
    ]
    documents = table(
        spark, (make_document(*id_and_text) for id_and_text in enumerate(texts))
    )
    for row in records(Sanitiser().find_spans(documents)):
        spans = [(span["kind"], span["start"], span["end"]) for span in row["spans"]]
        assert [
            span for span in spans if span[0] != "term"
        ] == find_identifiers_reference(texts[row["doc_id"]])


def test_masks_identifiers_including_overlapping_spans(spark):
    expected_by_text = {
        "\N{BLOSSOM} ann@example.org\ufeff, 192.0.2.7.": "\N{BLOSSOM} [EMAIL]\ufeff, [IP].",
        "root@192.0.2.8 pays 4111-1111-1111-1111": "[EMAIL] pays [CARD]",
        "+1 555 0100 99@example.net": "[PHONE][EMAIL]",
        "300.1.1.1 4111111111111112 +1234567": "300.1.1.1 4111111111111112 +1234567",
    }
    assert sanitise_texts(spark, expected_by_text, min_support=2) == list(
        expected_by_text.values()
    )


@pytest.mark.parametrize(
    ("min_support", "seen_once"), [(1, "[REMOVED]"), (2, "Quentin")]
)
def test_generalises_or_redacts_quasi_identifiers(spark, min_support, seen_once):
    padding = " and so on" * 20
    pii_texts = [
        f"Write to Kowalczyk Zyxwv at k@example.org{padding} KOWALCZYK{end}"
        for end in ".!"
    ]
    low_support_text = "Write to Quentin at q@example.org"
    clean_texts = [f"Write to kowtowing {i} at once{padding}" for i in range(40)]
    expected = [
        f"Write to kow* [REMOVED] at [EMAIL]{padding} kow*{end}" for end in ".!"
    ]
    expected += [f"Write to {seen_once} at [EMAIL]"] * 2
    texts = [*pii_texts, low_support_text, low_support_text, *clean_texts]
    assert (
        sanitise_texts(spark, texts, min_support=min_support) == expected + clean_texts
    )


def test_treats_configured_names_as_identifiers(spark):
    texts = [
        "Émile Vask, harpist",
        "the harpist ÉMILE VASK",
        "Émile Vasko",
        *["the harbour"] * 30,
    ]
    expected = ["[NAME], har*", "the har* [NAME]", *texts[2:]]
    assert sanitise_texts(spark, texts, names=["Émile Vask"]) == expected


@pytest.mark.parametrize(("margin", "hidden"), [(-1e-6, "[REMOVED]"), (1e-6, "Nowak")])
def test_disclosure_is_mutual_information_over_information_content(
    spark, margin, hidden
):
    texts = [
        "Nowak: 192.0.2.1",
        "Nowak, 192.0.2.1",
        "192.0.2.1",
        "Nowak",
        "nowak",
        "NOWAK",
    ]
    texts += ["else"] * 94
    disclosure = math.log((2 / 100) / (3 / 100 * 5 / 100)) / -math.log(3 / 100)
    expected = [f"{hidden}: [IP]", f"{hidden}, [IP]", "[IP]", *texts[3:]]
    assert sanitise_texts(spark, texts, threshold=disclosure + margin) == expected


@pytest.mark.parametrize("near", [0, 3, 9])
def test_redacts_quasi_identifier_at_any_distance_from_identifier(spark, near):
    bodies = [f" {i}{'' if i < near else ' and so on' * 50}" for i in range(10)]
    pii_texts = [f"Dear Zyxwv{body} k@example.org" for body in bodies]
    clean_texts = [f"Dear all{body}" for body in bodies] * 9
    expected = [f"Dear [REMOVED]{body} [EMAIL]" for body in bodies]
    assert sanitise_texts(spark, pii_texts + clean_texts) == expected + clean_texts


@pytest.mark.parametrize(("threshold", "broadcast"), [(0.9, 1_000), (0.55, 5), (1, 0)])
def test_masked_terms_match_brute_force_cooccurrence(
    spark, monkeypatch, threshold, broadcast
):
    monkeypatch.setattr("tillmart.llm.disclosure._BROADCAST_FORMS", broadcast)
    rng = random.Random(0)
    documents = []
    for _ in range(200):
        terms = [f"w{int(2_000 ** rng.random())}word" for _ in range(40)]
        user_ids = [int(60 ** rng.random()) for _ in range(rng.randint(0, 2))]
        documents.append(
            (terms, [f"u{n}@example.{tld}" for n in user_ids for tld in ("org", "net")])
        )
    documents += documents[:20]

    doc_features = [
        ({*terms, *(f"{term[:3]}*" for term in terms)}, {*emails})
        for terms, emails in documents
    ]
    doc_freq = Counter(
        item for forms, emails in doc_features for item in forms | emails
    )
    pair_freq = Counter(
        pair for forms, emails in doc_features for pair in product(forms, emails)
    )

    def discloses(form, email):
        information = -math.log(doc_freq[email] / len(documents))
        return (
            math.log(pair_freq[form, email] / doc_freq[form]) + information
        ) / information >= threshold

    def sanitise_term(term, emails):
        safe_forms = (
            f
            for f in (term, f"{term[:3]}*")
            if not any(discloses(f, e) for e in emails)
        )
        return next(safe_forms, "[REMOVED]")

    texts = [" ".join(terms + emails) for terms, emails in documents]
    assert sanitise_texts(spark, texts, threshold=threshold) == [
        " ".join(
            [sanitise_term(term, emails) for term in terms] + ["[EMAIL]"] * len(emails)
        )
        for terms, emails in documents
    ]


def test_documents_without_identifiers_are_unchanged(odd_table, no_documents):
    assert to_sorted_tuples(Sanitiser().sanitise(odd_table)) == to_sorted_tuples(
        odd_table
    )
    assert Sanitiser().find_spans(no_documents).isEmpty()


def test_sanitises_large_and_duplicate_rows_with_nulls(spark):
    contact_list = "".join(
        f"{random_text(n, 1)} user{n}@example.org " for n in range(5_000)
    )
    long_email = "x@" + "y." * 20_000 + "z"
    rows = [
        make_document(1, contact_list),
        *[make_document(None, long_email, None, None)] * 2,
    ]
    result = Sanitiser().sanitise(table(spark, rows, clashing=True))
    masked = "[REMOVED] [EMAIL] " * 5_000
    assert [row[:2] for row in to_sorted_tuples(result)] == [(None, "[EMAIL]")] * 2 + [
        (1, masked)
    ]


def test_sample_corpus_identifiers_match_reference(spark, medium_tables):
    def summarise_identifiers(row):
        spans = find_identifiers_reference(row["text"])
        serialised = ",".join("%s:%d:%d" % span for span in spans)
        counts = (
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        )
        return (
            row["doc_id"],
            *counts,
            hashlib.sha256(serialised.encode()).hexdigest(),
            serialised,
        )

    rows = records(queries.read_table(spark, medium_tables, "documents"))
    result = to_sorted_tuples(queries.personal_data(spark, medium_tables))
    without_terms = [(*row[:-1], row[-1].split(",term:")[0]) for row in result]
    assert without_terms == sort_rows(map(summarise_identifiers, rows))
    assert without_terms != result
