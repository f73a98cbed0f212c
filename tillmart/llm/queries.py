"""Queries that run the corpus operators on a folder of tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.llm import bpe, importance, neighbours, simhash, wordpiece
from tillmart.llm.curriculum import Curriculum
from tillmart.llm.disclosure import TERM_KIND, Sanitiser
from tillmart.llm.documents import broadcast_join_if_small
from tillmart.llm.identifiers import IDENTIFIER_KINDS
from tillmart.llm.language import fit_language_model
from tillmart.llm.quality_rules import QualityFilter
from tillmart.operators.joins import prefilter_for_batch
from tillmart.operators.ordered import GroupOrder
from tillmart.session import materialize_as_files
from tillmart.storage.files import Folder

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_VOCABULARY_FILE = "piece_bpe_32k.model"

NUM_FOLDS = 5
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20

_ROW_GROUP_BYTES = 128 * 1024 * 1024


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `sf_dir`."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all documents, repartitioning a single small file since it may not be splittable."""
    documents = read_table(spark, sf_dir, "documents")
    is_single_file = len(documents.inputFiles()) == 1
    if (
        is_single_file
        and Folder(spark, f"{sf_dir}/documents.parquet").size_in_bytes()
        < _ROW_GROUP_BYTES
    ):
        return documents.repartition(spark.sparkContext.defaultParallelism)
    return documents


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def rotating_schedules(documents: DataFrame) -> DataFrame:
    """Build per-source schedules with overall weights cycling 1, 2, 3 by name, nulls last.

    Training starts with a more uniform mix and shifts towards the higher-weighted sources.
    """
    sources = materialize_as_files(
        documents.select("source", F.isnull("source").alias("unnamed")).distinct()
    )
    order = GroupOrder.of(sources, [], ["unnamed", "source"])
    weight = F.col("earlier") % 3 + 1
    delta = (weight - 2) / 2
    return order.with_totals_before(sources, earlier=F.lit(1)).select(
        "source", F.array(weight - delta, weight + delta).alias("weights")
    )


def importance_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample documents similar to those labelled high quality, at the positive label rate."""
    documents = read_documents(spark, sf_dir).select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels")
    is_positive = F.col("quality") == 1
    positives = labels.filter(is_positive).select("doc_id")
    target = broadcast_join_if_small(
        prefilter_for_batch(positives, documents, ["doc_id"]),
        positives,
        ["doc_id"],
        "semi",
    )
    (positive_rate,) = labels.agg(
        F.coalesce(F.avg(is_positive.cast("int")), F.lit(1.0))
    ).first()
    return importance.resample(
        documents, target, round(positive_rate * documents.count())
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, using an 80/20 train/holdout split."""
    documents = read_documents(spark, sf_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0
    predictions = fit_language_model(documents.filter(~held_out)).predict(documents)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Count the words and greedy WordPiece tokens in each document."""
    path = tokenizer_path(PIECE_VOCABULARY_FILE, tokenizers)
    automaton = wordpiece.PieceAutomaton.from_sentencepiece(path)
    return wordpiece.count_tokens(read_documents(spark, sf_dir), automaton)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan how often and when each document is used in training to match the source weights."""
    documents = read_documents(spark, sf_dir)
    plan = Curriculum(rotating_schedules(documents)).plan(documents)
    return plan.withColumn("first_position", F.get("positions", 0)).drop("positions")


def token_digests(
    spark: SparkSession, sf_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token IDs and decoded text."""
    tokenizer = bpe.ByteTokenizer(tokenizer_path(BYTE_TOKENIZER_FILE, tokenizers))
    return bpe.round_trip(read_documents(spark, sf_dir), tokenizer).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(read_documents(spark, sf_dir))
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate documents against rules that provably retain each language's high-quality ones."""
    documents = read_documents(spark, sf_dir)
    labels = read_table(spark, sf_dir, "labels")
    results = QualityFilter().judge(documents, labels)
    return results.withColumn("failed_rules", F.array_join("failed_rules", ","))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's personal identifiers (PII) and the terms that could disclose them."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_spans(span_kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == span_kind)).cast(
            "long"
        )

    identifiers = F.filter("spans", lambda span: span["kind"] != TERM_KIND)
    detections = Sanitiser().find_spans(read_documents(spark, sf_dir))
    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in IDENTIFIER_KINDS),
        F.sha2(format_spans(identifiers), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    vectors = read_table(spark, sf_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.nearest_neighbours(vectors, queries, NUM_NEIGHBOURS)
