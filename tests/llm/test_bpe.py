"""Test the BPE automaton against a naive merge implementation and the `tokenizers` library."""

import hashlib
import random
import struct

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import sort_rows, records, to_sorted_tuples
from tests.llm.memory import within_memory
from tillmart.llm import bpe, queries, tasks
from tillmart.llm.merge_automaton import MergeAutomaton

FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", "'s", "'LL", "<|endoftext|>", "aaa", "==", "00", "é"]
)


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.ByteTokenizer(queries.tokenizer_path(queries.BYTE_TOKENIZER_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(queries.tokenizer_path(queries.BYTE_TOKENIZER_FILE))


def pack_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def encode_with_library(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def apply_merges_reference(word, merges):
    tokens = list(word)
    for merged_id, pair in enumerate(merges, 256):
        i = 0
        while i < len(tokens):
            if tuple(tokens[i : i + 2]) == pair:
                tokens[i : i + 2] = [merged_id]
            i += 1
    return tokens


def test_automaton_matches_reference_for_random_merges():
    rng = random.Random(0)
    for _ in range(400):
        vocab = {byte: bytes([byte]) for byte in range(256)}
        merges = []
        alphabet = b"abc"[: rng.randint(1, 3)]
        for _ in range(rng.randint(0, 25)):
            left, right = rng.choices(
                [*alphabet, *alphabet, *range(256, len(vocab))], k=2
            )
            if vocab[left] + vocab[right] not in vocab.values():
                merges.append((left, right))
                vocab[len(vocab)] = vocab[left] + vocab[right]
        automaton = MergeAutomaton(vocab, merges)
        for length in range(30):
            word = bytes(rng.choices(alphabet, k=length))
            assert automaton.encode(word) == apply_merges_reference(word, merges)


@given(st.lists(FRAGMENTS | st.text(max_size=6), max_size=12).map("".join))
@example("a\U000323b0's 1\u0558!")
@settings(max_examples=1_000, deadline=None, database=None)
def test_token_ids_match_library_for_arbitrary_text(tokenizer, library, text):
    assert tokenizer.encode(text) == pack_ids(encode_with_library(library, text))
    assert tokenizer.decode(tokenizer.encode(text)) == text


@pytest.mark.parametrize("stretch_length", [1, 7])
def test_token_ids_are_independent_of_chunk_boundaries(
    tokenizer, library, monkeypatch, stretch_length
):
    monkeypatch.setattr(tasks, "STRETCH_LENGTH", stretch_length)
    fragments = [
        *"  \n\t\x1c\x85\xa0\u3000'.7é\U000323b0",
        "the",
        "'ll",
        "<|endoftext|>",
    ]
    text = "".join(random.Random(0).choices(fragments, k=20_000))
    assert tokenizer.encode(text) == pack_ids(encode_with_library(library, text))


def test_encodes_long_text_within_memory_limit(tokenizer, library):
    phrase, repeats = " on and on", 200_000
    with within_memory(megabytes=20):
        ids = tokenizer.encode(phrase * repeats)
    assert ids == pack_ids(encode_with_library(library, phrase)) * repeats


def test_decode_and_encode_match_library_on_shuffled_vocabulary(tokenizer, library):
    ids = list(range(library.get_vocab_size() + 2))
    random.Random(0).shuffle(ids)
    text = library.decode(ids, skip_special_tokens=False)
    assert tokenizer.decode(pack_ids(ids)) == text
    for variant in (text, text.replace(" ", "")):
        assert tokenizer.encode(variant) == pack_ids(
            encode_with_library(library, variant)
        )


def test_edge_case_texts_round_trip(
    tokenizer, library, odd_corpus, odd_table, no_documents
):
    encoded_df = bpe.encode(odd_table, tokenizer)
    expected_ids = [
        (row["doc_id"], encode_with_library(library, row["text"])) for row in odd_corpus
    ]
    assert to_sorted_tuples(encoded_df) == sort_rows(
        (doc_id, len(ids), pack_ids(ids)) for doc_id, ids in expected_ids
    )
    expected_texts = sort_rows((row["doc_id"], row["text"] or "") for row in odd_corpus)
    assert to_sorted_tuples(bpe.decode(encoded_df, tokenizer)) == expected_texts
    assert bpe.round_trip(no_documents, tokenizer).isEmpty()


def test_sample_corpus_digests_match_library(spark, small_tables, library):
    def compute_digests(row):
        ids = encode_with_library(library, row["text"])
        payloads = (
            pack_ids(ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    rows = records(queries.read_table(spark, small_tables, "documents"))
    assert to_sorted_tuples(queries.token_digests(spark, small_tables)) == sort_rows(
        map(compute_digests, rows)
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteTokenizer(queries.tokenizer_path("word_bpe_49k.json"))
