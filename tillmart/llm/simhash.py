"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

Fingerprints within a small Hamming distance are even closer in at least one segment. Each segment
therefore has a hash table, which is probed with a small Hamming ball around the segment's value,
and candidates are verified on all 64 bits. The search is exact and follows Norouzi, Punjani and
Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012). Exact duplicates share a
fingerprint and are searched only once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.llm.documents import row_key, attach_document
from tillmart.llm.tasks import map_column, chunk_text
from tillmart.operators.components import connected_components
from tillmart.operators.joins import lookup_join
from tillmart.operators.rows import union_all
from tillmart.session import materialize_as_files

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Maximum fingerprints compared per probe; larger buckets are searched by exact lookup instead.
BUCKET_LIMIT = 4_096

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_WHITESPACE_PATTERN = re.compile(rb"\s")


def _shingles(text: bytes, size: int) -> Iterator[Iterable[Sequence[bytes]]]:
    """Yield shingles of `size` words, chunk by chunk. A text with fewer words is one shingle."""
    carryover, is_short = [], True
    for chunk in chunk_text(text, _WHITESPACE_PATTERN):
        words = carryover = carryover + chunk.lower().split()
        if len(words) >= size:
            yield zip(*(words[start:] for start in range(size)))
            carryover = words[len(words) - size + 1 :]
            is_short = False
    if is_short and carryover:
        yield [carryover]


def fingerprint(text: bytes, shingle_words: int) -> bytes:
    """Compute the SimHash (bitwise majority of shingle hashes) as eight little-endian bytes."""
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.uint32)
    num_shingles = 0
    for shingles in _shingles(text, shingle_words):
        hashes = map(
            xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)
        )
        bits = np.unpackbits(np.fromiter(hashes, "<u8").view(np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint32)
        num_shingles += len(bits)
    return np.packbits(bit_counts > num_shingles // 2).tobytes()


def _bitmask(bits: Iterable[int]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(
        -(1 << bit) if bit == _FINGERPRINT_BITS - 1 else 1 << bit for bit in bits
    )


def _hamming_ball_sql(bits: Sequence[int], radius: int) -> str:
    """Build SQL for the array of all masks that flip up to `radius` of the given bits."""
    masks = (
        _bitmask(subset)
        for count in range(radius + 1)
        for subset in combinations(bits, count)
    )
    return f"cast(split('{' '.join(map(str, masks))}', ' ') as array<long>)"


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segments: int = 2,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Find all pairs of distinct `fingerprint` values within Hamming distance `max_distance`.

    Pairs are returned as `fingerprint` and `other`, in either order and possibly more than once.
    """
    query = F.col("fingerprint")
    other = F.col("other")
    flip = F.col("flip")
    boundaries = [_FINGERPRINT_BITS * i // segments for i in range(segments + 1)]
    bit_ranges = [range(*bounds) for bounds in pairwise(boundaries)][: max_distance + 1]
    # Pigeonhole principle: if every segment exceeded its radius, the sum would exceed the maximum.
    radii = [(max_distance - i) // segments for i in range(len(bit_ranges))]
    masks = F.lit([_bitmask(bits) for bits in bit_ranges]).cast("array<long>")
    hamming_balls = F.array(
        *(
            F.expr(_hamming_ball_sql(bits, radius))
            for bits, radius in zip(bit_ranges, radii)
        )
    )

    entries = fingerprints.select(query, F.posexplode(masks).alias("segment", "mask"))
    segment_value = query.bitwiseAND(F.col("mask"))
    index = entries.select(
        "segment", segment_value.alias("bucket"), query.alias("other")
    )
    probes = (
        entries.withColumn("flip", F.explode(hamming_balls[F.col("segment")]))
        .filter(segment_value.bitwiseXOR(flip) <= segment_value)
        .select("segment", segment_value.bitwiseXOR(flip).alias("bucket"), query, flip)
    )

    def scan_buckets(buckets: DataFrame) -> DataFrame:
        is_close = F.bit_count(query.bitwiseXOR(other)) <= max_distance
        matches = lookup_join(probes, buckets, ["segment", "bucket"], "inner")
        return matches.filter(is_close & ((flip != 0) | (other < query))).select(
            query, other
        )

    bucket_sizes = index.groupBy("segment", "bucket").count()
    hot_buckets = materialize_as_files(
        bucket_sizes.filter(F.col("count") > bucket_limit).drop("count")
    )
    if hot_buckets.isEmpty():
        return scan_buckets(index)
    hot_probes = lookup_join(probes, hot_buckets, ["segment", "bucket"], "left_semi")
    candidates = _expand_probes(hot_probes, bit_ranges, radii, max_distance)
    return union_all(
        scan_buckets(
            lookup_join(index, hot_buckets, ["segment", "bucket"], "left_anti")
        ),
        lookup_join(
            candidates,
            fingerprints.select(query.alias("other")),
            ["other"],
            "left_semi",
        ),
    )


def _expand_probes(
    probes: DataFrame,
    bit_ranges: Sequence[range],
    radii: Sequence[int],
    max_distance: int,
) -> DataFrame:
    """Enumerate candidates within `max_distance` by flipping bits outside each probe's segment.

    The cost per probe is independent of bucket size, and the work is spread across all tasks.
    """
    hamming_balls = []
    for bits, radius in zip(bit_ranges, radii):
        other_bits = [bit for bit in range(_FINGERPRINT_BITS) if bit not in bits]
        remaining_radii = range(max_distance, max_distance - radius - 1, -1)
        hamming_balls.append(
            F.array(
                *(F.expr(_hamming_ball_sql(other_bits, r)) for r in remaining_radii)
            )
        )
    remaining_masks = F.array(*hamming_balls)[F.col("segment")][F.bit_count("flip")]
    other = F.col("fingerprint").bitwiseXOR(F.col("flip")).bitwiseXOR(F.col("rest"))
    candidates = probes.withColumn("rest", F.explode(remaining_masks)).select(
        "fingerprint", other.alias("other")
    )
    return candidates.filter(F.col("other") != F.col("fingerprint"))


def _classify(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `key` and `fingerprint`, and each fingerprint's cluster `leader` key."""

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return [
            np.frombuffer(
                b"".join(map(fingerprint, encoded, repeat(shingle_words))), "<i8"
            )
        ]

    keyed = documents.select(row_key("text"), "text")
    rows = materialize_as_files(
        map_column(keyed, "text", compute_fingerprints, "fingerprint long")
    )
    sort_key = F.struct(F.isnull("key.doc_id").alias("nameless"), "key")
    fingerprints = materialize_as_files(
        rows.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    components = connected_components(
        find_near_duplicate_pairs(fingerprints, max_distance)
    )
    clustered = lookup_join(
        fingerprints,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
    )
    clustered = clustered.withColumn("root", F.coalesce("root", "fingerprint"))
    representatives = clustered.groupBy("root").agg(
        F.min("first")["key"].alias("leader")
    )
    return rows, lookup_join(clustered, representatives, ["root"]).select(
        "fingerprint", "leader"
    )


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each input row.

    `component_id` is the smallest `doc_id` in the connected component of close fingerprints, or
    null if all are null. Texts are fingerprinted in full after ASCII lowercasing. A text with too
    few words is a single shingle; a null or blank text has fingerprint 0 and is clustered like any
    other. Other columns are ignored, duplicate rows share a cluster, and empty input gives no rows.
    """
    rows, clusters = _classify(documents, shingle_words, max_distance)
    return lookup_join(rows, clusters, ["fingerprint"]).select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per `cluster_near_duplicates` cluster: the smallest `doc_id`, nulls last."""
    _, clusters = _classify(documents, shingle_words, max_distance)
    representatives = clusters.select(F.col("leader").alias("key")).distinct()
    return attach_document(representatives, documents, row_key("text")).select(
        "document.*"
    )
