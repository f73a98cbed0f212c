"""Builders for small synthetic test corpora."""

import random
import re

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = (
    "key document size fingerprint kept stratum spans mentions digest position score rank "
    "n_tokens n_words target weights leader repeat"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed, num_words=80, alphabet="abcdefghijklmnop"):
    """Generate `num_words` random words separated by spaces and occasional newlines."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(num_words)
    )
    return "".join(word + rng.choice(" " * 11 + "\n") for word in words).strip()


def make_document(doc_id, text, lang="en", source="web"):
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def table(spark, rows, clashing=False):
    arrow_table = pa.Table.from_pylist(list(rows), DOCUMENT_SCHEMA)
    for name in CONFLICTING_COLUMNS if clashing else ():
        arrow_table = arrow_table.append_column(
            name, pa.array(["extra"] * len(arrow_table), pa.string())
        )
    return spark.createDataFrame(arrow_table).repartition(3)


def make_edge_case_documents():
    """Build rows covering nulls in each column, empty/huge/unusual texts and duplicate rows/ids."""
    return [
        make_document(1, None, None, None),
        make_document(2, ""),
        make_document(3, " \t\r\n\v\f"),
        make_document(4, "one"),
        make_document(5, "Two WORDS", source=None),
        make_document(
            6, "no\N{NO-BREAK SPACE}break \x1c\x85 \0 ÉCOLE İ ß 漢字 \N{BLOSSOM} é"
        ),
        make_document(7, random_text(7, 30_000), source="books"),
        make_document(8, "x" * 200_000, lang=None),
        make_document(9, "9" * 50_000 + " 1-2" * 5_000),
        make_document(10, "again and again\n" * 2_000),
        make_document(11, random_text(11)),
        make_document(11, random_text(11)),
        make_document(11, random_text(12)),
        make_document(12, random_text(11), source="books"),
        make_document(None, random_text(13)),
        make_document(None, random_text(14), None, None),
        make_document(-1, random_text(13)),
    ]
