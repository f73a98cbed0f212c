"""Language identification with a string kernel.

Similarity is measured with the normalised blended-spectrum presence kernel, which counts the
distinct character n-grams, up to a maximum length, shared by two texts. A few texts serve as
Nystroem landmarks, and one ridge regression per language is fitted on the kernel values against
them.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmart.llm.columns import deterministic_uniform
from tillmart.llm.documents import broadcast_join_if_small
from tillmart.llm.tasks import STRETCH_LENGTH, map_batches, map_column, slice_batches
from tillmart.session import materialize_as_files

UNDETERMINED = "und"

# Longer texts are used as landmarks only if a language has too few shorter ones.
_LANDMARK_CHARS = 8_000
# Limit the size of each slice's presence matrix and the number of partial sums collected.
_SLICE_BYTES = 256 * 1024
_FITTING_TASKS = 32

_NGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

NgramPresence = tuple[np.ndarray, np.ndarray]


@cache
def _char_normalization_table() -> np.ndarray:
    """Build a code point lookup that lowercases letters and marks and maps the rest to a space."""
    table = np.full(sys.maxunicode + 1, ord(" "), np.uint32)
    for character in filter(str.isprintable, map(chr, range(len(table)))):
        if unicodedata.category(character)[0] in "LM":
            table[ord(character)] = ord(character.lower()[0])
    return table


def ngram_presence(texts: Sequence[str], max_n: int) -> NgramPresence:
    """Return the 64-bit hashes of all n-grams and a boolean n-gram-by-text presence matrix.

    Long texts are processed in overlapping chunks, so only distinct n-grams accumulate in memory.
    """
    padded = [f" {text} " for text in texts]
    offsets = range(0, max(map(len, padded), default=1), STRETCH_LENGTH)
    chunks = (
        [text[i : i + STRETCH_LENGTH + max_n - 1] for text in padded] for i in offsets
    )
    return reduce(_merge_presence, (_chunk_presence(chunk, max_n) for chunk in chunks))


def _merge_presence(one: NgramPresence, other: NgramPresence) -> NgramPresence:
    keys = np.union1d(one[0], other[0])
    presence = np.zeros((len(keys), one[1].shape[1]), bool)
    for chunk_keys, chunk_presence in (one, other):
        presence[np.searchsorted(keys, chunk_keys)] |= chunk_presence
    return keys, presence


def _chunk_presence(texts: Sequence[str], max_n: int) -> NgramPresence:
    encoded = "".join(texts).encode("utf-32-le")
    characters = _char_normalization_table()[np.frombuffer(encoded, "<u4")].astype(
        np.uint64
    )
    text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), list(map(len, texts)))
    keys, blocks, ngrams = [], [], characters
    for length in range(1, max_n + 1):
        start_text_ids = text_ids[: len(ngrams)]
        end_text_ids = text_ids[length - 1 :]
        codes, distinct = pd.factorize(ngrams, size_hint=1024)
        # N-grams that cross a text boundary go to an extra column, which is then dropped.
        block = np.zeros((len(distinct), len(texts) + 1), bool)
        block[
            codes, np.where(start_text_ids == end_text_ids, start_text_ids, len(texts))
        ] = True
        keys.append(distinct)
        blocks.append(block[:, :-1])
        ngrams = ngrams[:-1] * _NGRAM_HASH_MULTIPLIER + characters[length:]
    return np.concatenate(keys), np.concatenate(blocks)


@dataclass(frozen=True)
class Landmarks:
    """The sorted `ngrams` of the landmark texts, each with a bitmap of landmarks containing it."""

    longest: int
    ngrams: np.ndarray
    holders: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], max_n: int) -> Landmarks:
        ngrams, presence = ngram_presence(texts, max_n)
        order = np.argsort(ngrams)
        bitmaps = np.packbits(presence[order], axis=1)
        return cls(max_n, ngrams[order], bitmaps, np.sqrt(presence.sum(axis=0)))

    def kernel(self, texts: Sequence[str]) -> np.ndarray:
        """Compute the text-by-landmark kernel matrix with a single matrix product."""
        ngrams, presence = ngram_presence(texts, self.longest)
        indices = np.searchsorted(self.ngrams, ngrams).clip(max=len(self.ngrams) - 1)
        matched = self.ngrams[indices] == ngrams
        in_landmark = np.unpackbits(
            self.holders[indices[matched]], axis=1, count=len(self.norms)
        )
        shared_counts = presence[matched].astype(np.float32).T @ in_landmark.astype(
            np.float32
        )
        return shared_counts / np.outer(np.sqrt(presence.sum(axis=0)), self.norms)


@dataclass(frozen=True)
class LanguageModel:
    """A kernel ridge classifier with a landmark-by-language matrix of `coefficients`."""

    languages: Sequence[str]
    landmarks: Landmarks
    coefficients: np.ndarray

    def predict(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `lang_pred` and a `score` from 0 to 1 for each input row.

        Predictions use the full text and ignore other columns. Texts that are null or have no
        letters get `und` and 0, as do all texts if the model had no training data. Ties between
        languages are broken by code point order. Duplicate rows get the same prediction, and empty
        input returns no rows.
        """
        texts_df = documents.select("doc_id", "text")
        output_schema = "lang_pred string, score double"
        return map_column(texts_df, "text", self._classify, output_schema, _SLICE_BYTES)

    def _classify(self, column: pa.Array) -> list[pa.Array | np.ndarray]:
        texts = column.fill_null("").to_pylist()
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_rows = [i for i, text in enumerate(texts) if any(map(str.isalpha, text))]
        if valid_rows and self.languages:
            lang_scores = (
                self.landmarks.kernel([texts[i] for i in valid_rows])
                @ self.coefficients
            )
            # Round off floating-point error, which varies with the shape of the matrix product.
            lang_scores = lang_scores.round(6)
            predictions[valid_rows] = np.array(self.languages, object)[
                lang_scores.argmax(axis=1)
            ]
            scores[valid_rows] = lang_scores.max(axis=1).clip(0, 1)
        return [pa.array(predictions, pa.string()), scores]


def fit_language_model(
    labelled: DataFrame,
    rows_per_language: int = 4_000,
    n_landmarks: int = 256,
    max_n: int = 3,
    l2_penalty: float = 0.01,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on `doc_id`, `text` and `lang`, skipping rows with no label or no letters.

    Samples up to about `rows_per_language` full texts per language and deduplicates them. The
    `n_landmarks` landmarks are split evenly across languages, with at least one each.
    """
    sample_df = _sample_training_data(labelled, rows_per_language, seed)
    languages = sorted(
        row.lang for row in sample_df.select("lang").distinct().collect()
    )
    if not languages:
        return LanguageModel([], Landmarks.of([], max_n), np.zeros((0, 0)))

    landmark_texts = _select_landmark_texts(
        sample_df, max(n_landmarks // len(languages), 1), seed
    )
    basis = Landmarks.of(landmark_texts, max_n)
    gram, moments = _normal_equations(sample_df, basis, languages)

    eigenvalues, eigenvectors = np.linalg.eigh(basis.kernel(landmark_texts))
    above_tolerance = eigenvalues > 1e-9 * eigenvalues.max()
    whiten = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    penalised = whiten.T @ gram @ whiten + l2_penalty * np.eye(above_tolerance.sum())
    return LanguageModel(
        languages, basis, whiten @ np.linalg.solve(penalised, whiten.T @ moments)
    )


def _sample_training_data(
    labelled: DataFrame, rows_per_language: int, seed: int
) -> DataFrame:
    valid_df = labelled.select("doc_id", "lang", "text").where(
        F.col("text").rlike(r"\p{L}")
    )
    rates_df = valid_df.groupBy("lang").agg(
        (rows_per_language / F.count("*")).alias("rate")
    )
    joined_df = broadcast_join_if_small(valid_df, rates_df, ["lang"], "inner")
    sample_df = joined_df.where(
        deterministic_uniform(seed, "doc_id", "text") < F.col("rate")
    )
    return materialize_as_files(sample_df.select("lang", "text").distinct())


def _select_landmark_texts(
    sample: DataFrame, per_language: int, seed: int
) -> list[str]:
    window = Window.partitionBy("lang").orderBy(
        F.greatest(F.length("text"), F.lit(_LANDMARK_CHARS)),
        deterministic_uniform(seed, "text"),
    )
    ranked_df = sample.withColumn("place", F.row_number().over(window))
    return sorted(
        {row.text for row in ranked_df.where(F.col("place") <= per_language).collect()}
    )


def _normal_equations(
    sample: DataFrame, basis: Landmarks, languages: Sequence[str]
) -> list[np.ndarray]:
    """Compute K'K and K'Y for the sample's kernel matrix K and one-versus-rest targets Y."""
    shape = (len(basis.norms), len(basis.norms) + len(languages))
    classes = np.array(languages, object)

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            kernel = basis.kernel(batch["text"].to_pylist())
            targets = batch["lang"].to_numpy(zero_copy_only=False)[:, None] == classes
            sums += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = map_batches(
        sample.coalesce(_FITTING_TASKS), accumulate, "sums binary"
    ).collect()
    total = sum(np.frombuffer(row.sums).reshape(shape) for row in partial_sums)
    return np.hsplit(total, [shape[0]])
