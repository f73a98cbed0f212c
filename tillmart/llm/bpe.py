"""Byte-level BPE encoding and decoding of whole corpora.

Token ids are stored in a binary column as little-endian unsigned 32-bit integers, the format that
training jobs memory-map.
"""

from __future__ import annotations

import json
import re
import struct
import sys
from collections.abc import Callable, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame

from tillmart.llm.merge_automaton import MergeAutomaton
from tillmart.llm.tasks import map_column, chunk_text

# Byte-level tokenizers use this pattern to split text into words before applying merges.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The start of a whitespace run is a safe chunk boundary: no word spans it or depends on text
# beyond it.
_WORD_BREAK_PATTERN = regex.compile(r"(?<=\S)\s")

# Size limit of each worker's word-to-ids cache, including per-entry overhead.
_MAX_CACHE_BYTES = 96 * 1024 * 1024
_CACHE_ENTRY_BYTES = 128

_ENCODED_SCHEMA = "n_tokens long, token_ids binary"


class _BoundedCache(dict):
    """A memoisation cache that is cleared completely when it exceeds its size limit."""

    def __init__(self, compute: Callable[[str], bytes]):
        self._compute, self._bytes = compute, 0

    def __missing__(self, word: str) -> bytes:
        if self._bytes > _MAX_CACHE_BYTES:
            self.clear()
            self._bytes = 0
        self[word] = ids = self._compute(word)
        self._bytes += len(word) + len(ids) + _CACHE_ENTRY_BYTES
        return ids


class ByteTokenizer:
    """A byte-level BPE tokenizer that compiles a `tokenizers` JSON file into an automaton."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_bytes())
        _require_plain_byte_level(spec)
        vocab = spec["model"]["vocab"]
        char_to_byte = _bytes_by_character()
        labels = {
            token_id: bytes(map(char_to_byte.get, text))
            for text, token_id in vocab.items()
        }
        merges = spec["model"]["merges"]
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in merges)
        self._automaton = MergeAutomaton(
            labels, [(vocab[a], vocab[b]) for a, b in pairs]
        )

        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        added_tokens = sorted(self._added, key=len, reverse=True)
        self._added_names = re.compile(
            f"({'|'.join(map(re.escape, added_tokens)) or '(?!)'})"
        )
        labels |= {token_id: text.encode() for text, token_id in self._added.items()}
        self._labels = pa.array(
            [labels.get(token_id, b"") for token_id in range(max(labels) + 1)]
        )

        self._recent_letters = _recent_letters()
        self._ids_of = _BoundedCache(self._encode_word)

    def _encode_word(self, word: str) -> bytes:
        ids = self._automaton.encode(word.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    def _words(self, text: str) -> list[str]:
        masked, count = self._recent_letters.subn("?", text)
        if count:
            return [
                text[slice(*match.span())]
                for match in _PRETOKENIZE_PATTERN.finditer(masked)
            ]
        return _PRETOKENIZE_PATTERN.findall(text, concurrent=False)

    def _encode_plain(self, text: str) -> bytes:
        return b"".join(map(self._ids_of.__getitem__, self._words(text)))

    def encode(self, text: str) -> bytes:
        """Encode text as packed token ids. Added tokens in the text map directly to their ids."""
        ids: list[bytes] = []
        for index, part in enumerate(self._added_names.split(text)):
            if index % 2:
                ids.append(struct.pack("<I", self._added[part]))
            else:
                ids.extend(
                    map(self._encode_plain, chunk_text(part, _WORD_BREAK_PATTERN))
                )
        return b"".join(ids)

    def decode(self, packed: bytes) -> str:
        """Decode packed token ids, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        ids = np.frombuffer(packed, "<u4")
        labels = self._labels.take(ids[ids < len(self._labels)])
        return str(
            labels.buffers()[2][: labels.total_values_length], "utf-8", "replace"
        )


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pretokenizer = spec["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    extras = [
        spec["normalizer"],
        pretokenizer.get("add_prefix_space"),
        *map(model.get, options),
    ]
    for token in spec["added_tokens"]:
        extras += [token["single_word"], token["lstrip"], token["rstrip"]]
    is_byte_level = pretokenizer.get("type") == "ByteLevel" and pretokenizer.get(
        "use_regex", True
    )
    if model["type"] != "BPE" or not is_byte_level or any(extras):
        raise ValueError(
            "only byte-level BPE without normalizer, affixes or dropout is supported"
        )


def _bytes_by_character() -> dict[str, int]:
    """Map vocabulary characters to the bytes they represent.

    Visible Latin-1 bytes represent themselves. The others use code points starting at U+0100.
    """
    invisible = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    visible = {chr(byte): byte for byte in range(256) if byte not in invisible}
    return visible | {chr(256 + index): byte for index, byte in enumerate(invisible)}


@lru_cache(maxsize=1)
def _recent_letters() -> re.Pattern:
    """Build a regex for letters and digits too new for `tokenizers`, which sees them as symbols."""
    pattern = r"[\p{L}\p{N}]+"
    all_alnum = "".join(
        regex.findall(pattern, "".join(map(chr, range(sys.maxunicode + 1))))
    )
    recent = tokenizers.normalizers.Replace(
        tokenizers.Regex(pattern), ""
    ).normalize_str(all_alnum)
    # The character range is a fast pre-check before the exact lookbehind.
    return re.compile(
        f"[{recent[0]}-{recent[-1]}](?<=[{recent}])" if recent else "(?!)"
    )


def _encode_batch(tokenizer: ByteTokenizer, texts: pa.Array) -> list[pa.Array]:
    packed = pa.array(
        [tokenizer.encode(text or "") for text in texts.to_pylist()], pa.binary()
    )
    return [pc.divide(pc.binary_length(packed).cast(pa.int64()), 4), packed]


def _decode_batch(tokenizer: ByteTokenizer, packed: pa.Array) -> list[pa.Array]:
    return [
        pa.array(
            [tokenizer.decode(ids or b"") for ids in packed.to_pylist()], pa.string()
        )
    ]


def _encode_and_decode(tokenizer: ByteTokenizer, texts: pa.Array) -> list[pa.Array]:
    counts, packed = _encode_batch(tokenizer, texts)
    return [counts, packed, *_decode_batch(tokenizer, packed)]


def _apply_tokenizer(
    batch_fn: Callable[[ByteTokenizer, pa.Array], list[pa.Array]],
    tokenizer: ByteTokenizer,
    df: DataFrame,
    input_col: str,
    schema: str,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply `batch_fn` to `input_col` using a broadcast tokenizer.

    The broadcast size is bounded by the vocabulary, and each worker reuses its cache across tasks.
    """
    broadcast = df.sparkSession.sparkContext.broadcast(tokenizer)
    input_df = df.select("doc_id", *passthrough_cols, input_col)
    return map_column(
        input_df, input_col, lambda values: batch_fn(broadcast.value, values), schema
    )


def encode(documents: DataFrame, tokenizer: ByteTokenizer) -> DataFrame:
    """Tokenize documents, returning `doc_id`, `n_tokens` and `token_ids` for each input row.

    Texts and words are never truncated, and null text is treated as empty. Other columns are
    ignored, duplicate rows are encoded identically, and empty input returns no rows.
    """
    return _apply_tokenizer(
        _encode_batch, tokenizer, documents, "text", _ENCODED_SCHEMA
    )


def decode(encoded: DataFrame, tokenizer: ByteTokenizer) -> DataFrame:
    """Invert `encode`, returning `doc_id` and `text`. Null `token_ids` decode to empty text."""
    return _apply_tokenizer(
        _decode_batch, tokenizer, encoded, "token_ids", "text string"
    )


def round_trip(
    documents: DataFrame, tokenizer: ByteTokenizer, *passthrough_cols: str
) -> DataFrame:
    """Return the output of `encode` plus `decoded` text and any `passthrough_cols`, in one pass."""
    schema = f"{_ENCODED_SCHEMA}, decoded string"
    return _apply_tokenizer(
        _encode_and_decode, tokenizer, documents, "text", schema, passthrough_cols
    )
