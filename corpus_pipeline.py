"""Five-stage pipeline that converts raw documents to token ids for training.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns, including extra ones. Null ids, languages
and sources are passed through, texts are never truncated, and empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.llm import bpe, queries, simhash
from tillmart.llm.curriculum import Curriculum
from tillmart.llm.disclosure import Sanitiser
from tillmart.llm.documents import with_file_order_sequence
from tillmart.llm.quality_rules import QualityFilter
from tillmart.session import materialize_as_files


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty and low-quality texts. Duplicates are kept or dropped together."""
    return QualityFilter().keep(docs, queries.read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster, the lowest `doc_id`. Null and zero-word texts form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sanitise personal data and update `n_chars`. No rows are dropped; null texts stay null."""
    n_chars = F.coalesce(F.length("text"), "n_chars")
    return Sanitiser().sanitise(docs).withColumn("n_chars", n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times, in training order. Drop null and zero-word texts."""
    return Curriculum(queries.rotating_schedules(docs)).arrange(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and the SHA-256 of the decoded text. Null is treated as empty.

    `sequence` is the row's position in the materialized mix, which is its training order.
    """
    tokenizer = bpe.ByteTokenizer(queries.tokenizer_path(queries.BYTE_TOKENIZER_FILE))
    encoded_df = bpe.round_trip(with_file_order_sequence(docs), tokenizer, "sequence")
    return encoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "decoded"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", hide_personal_data),
    ("source_mix", mix_sources),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each intermediate result as files."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = materialize_as_files(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
