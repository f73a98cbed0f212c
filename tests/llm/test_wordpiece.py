"""Test WordPiece token counts against a greedy longest-match reference tokenizer."""

from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.compare import sort_rows, records, to_sorted_tuples
from tests.llm.corpus import split_words
from tests.llm.memory import within_memory
from tillmart.llm import queries, wordpiece
from tillmart.llm.wordpiece import PieceAutomaton, count_tokens

PIECES = st.sets(st.text("abé", min_size=1, max_size=4), max_size=14)


def greedy_pieces(word, initial_vocab, suffix_vocab):
    pieces, pos = [], 0
    while pos < len(word):
        vocab = suffix_vocab if pieces else initial_vocab
        matches = [
            word[pos : pos + size]
            for size in range(1, 17)
            if word[pos : pos + size] in vocab
        ]
        if not matches:
            return []
        pieces.append(matches[-1])
        pos += len(matches[-1])
    return pieces


def reference_token_counts(rows, initial_vocab, suffix_vocab):
    for row in rows:
        piece_counts = [
            len(greedy_pieces(word, initial_vocab, suffix_vocab))
            for word in split_words(row["text"])
        ]
        yield row["doc_id"], len(piece_counts), sum(
            max(count, 1) for count in piece_counts
        ), piece_counts.count(0)


@given(PIECES, PIECES, st.lists(st.text("abé", min_size=1, max_size=12), max_size=20))
@settings(max_examples=300, deadline=None, database=None)
def test_counts_match_greedy_reference_for_any_vocabulary(
    initial_vocab, suffix_vocab, words
):
    automaton = PieceAutomaton(initial_vocab, suffix_vocab)
    for word in words:
        assert automaton.count(word.encode()) == len(
            greedy_pieces(word, initial_vocab, suffix_vocab)
        )


@pytest.mark.parametrize(
    ("word", "count"), [("abcdx", 1), ("abcdz", 4), ("abcz", 0), ("abcd", 0)]
)
def test_failed_long_match_falls_back_to_shorter_pieces(word, count):
    assert (
        PieceAutomaton(["a", "abcdx"], ["b", "c", "cdy", "dz"]).count(word.encode())
        == count
    )


@given(
    st.lists(st.none() | st.text("abé \n", max_size=30), max_size=6), st.integers(1, 12)
)
@settings(max_examples=300, deadline=None, database=None)
def test_words_are_not_split_across_chunks(texts, chunk_bytes):
    initial_vocab = {"a", "ab", "é"}
    suffix_vocab = {"a", "bb", "é"}
    column = pa.array(["before", *texts, "after"])[1:-1]
    with patch.object(wordpiece, "_SLICE_BYTES", chunk_bytes):
        counts = PieceAutomaton(initial_vocab, suffix_vocab).count_texts(column)
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    assert list(zip(range(len(texts)), *counts)) == list(
        reference_token_counts(rows, initial_vocab, suffix_vocab)
    )


def test_counts_tokens_in_large_text_within_memory_limit():
    texts = pa.array(["some more words " * 2**22])
    with within_memory(160):
        counts = PieceAutomaton(["some", "word"], ["s"]).count_texts(texts)
    assert [count / 2**22 for (count,) in counts] == [3, 4, 1]


def test_edge_case_token_counts_match_reference(odd_corpus, odd_table, no_documents):
    initial_vocab = {*"abcdefghx9", "again", "漢"}
    suffix_vocab = {*"abcdefghijklmnop9", "xxx", "x", "字"}
    automaton = PieceAutomaton(initial_vocab, suffix_vocab)
    expected = sort_rows(
        reference_token_counts(odd_corpus, initial_vocab, suffix_vocab)
    )
    assert to_sorted_tuples(count_tokens(odd_table, automaton)) == expected
    assert count_tokens(no_documents, automaton).isEmpty()


def test_sample_corpus_token_counts_match_reference_with_real_vocabulary(
    spark, small_tables
):
    model = SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.PIECE_VOCABULARY_FILE)
    )
    # Skip the first 259 IDs: 3 special tokens and 256 byte-fallback tokens.
    vocab = {model.id_to_piece(token_id) for token_id in range(259, len(model))}
    initial_vocab = {piece[1:] for piece in vocab if piece[0] == "▁"}
    initial_vocab |= {piece for piece in vocab if len(piece) == 1}
    rows = records(queries.read_table(spark, small_tables, "documents"))
    expected = sort_rows(reference_token_counts(rows, initial_vocab, vocab))
    assert to_sorted_tuples(queries.token_counts(spark, small_tables)) == expected
