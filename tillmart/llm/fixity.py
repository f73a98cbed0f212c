"""Auditing replicas of a WARC collection with Merkle trees.

Each replica's tree has one root, followed by hash buckets of archives, archives, progressively
narrower offset ranges and finally records. A node is identified by its path and hashes its children
in order, so identical bytes produce identical trees and fan-out is bounded. The audit compares the
roots and only descends into nodes that differ between replicas.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.llm.warc import read_extents
from tillmart.operators.rows import union_all
from tillmart.session import materialize_as_files

# Offset range width at each tree level. Each must be a multiple of the next.
RANGE_BYTES = (16 * 1024 * 1024, 64 * 1024)

_HASH_PREFIX_LENGTH = 3
_EXTENT_COLUMNS = ("length", "digest", "readable", "record_id", "target_uri")


def _record_path(range_bytes: Sequence[int]) -> Column:
    offset = F.col("offset")
    starts = [offset - offset % width for width in range_bytes] + [offset]
    return F.concat_ws(
        "/",
        F.lit("root"),
        F.left(F.sha2("archive", 256), F.lit(_HASH_PREFIX_LENGTH)),
        F.url_encode("archive"),
        *(F.lpad(F.hex(start), 10, "0") for start in starts),
    )


def _build_parent_level(nodes: DataFrame, depth: int) -> DataFrame:
    """Build the next level up by hashing the sorted names and digests of each parent's children."""
    child = F.concat_ws("=", F.substring_index("path", "/", -1), F.hex("digest"))
    listing = F.concat_ws("/", F.lit(depth), F.sort_array(F.collect_list(child)))
    parent = F.substring_index("path", "/", depth).alias("path")
    return nodes.groupBy("replica", parent).agg(
        F.unhex(F.sha2(listing, 256)).alias("digest")
    )


@dataclass(frozen=True)
class MerkleForest:
    """Materialized Merkle trees, one per replica. `levels` holds nodes from roots to records."""

    replicas: Sequence[str]
    levels: Sequence[DataFrame]

    @classmethod
    def build(
        cls, extents: Mapping[str, DataFrame], range_bytes: Sequence[int] = RANGE_BYTES
    ) -> MerkleForest:
        """Build the trees from a mapping of replica name to `read_extents` output."""
        replica_dfs = (
            df.withColumn("replica", F.lit(name)) for name, df in extents.items()
        )
        records = union_all(*replica_dfs).withColumn("path", _record_path(range_bytes))
        levels = [materialize_as_files(records)]
        for depth in range(len(range_bytes) + 3, 0, -1):
            levels.append(materialize_as_files(_build_parent_level(levels[-1], depth)))
        return cls(list(extents), levels[::-1])

    def roots(self) -> DataFrame:
        """Return the root `digest` of each non-empty `replica`."""
        return self.levels[0].select(
            "replica", F.lower(F.hex("digest")).alias("digest")
        )

    def disputed_extents(self) -> DataFrame:
        """Traverse the trees top-down and return the extents wherever the replicas differ."""
        nodes = self.levels[0]
        for depth, children in enumerate(self.levels[1:], 1):
            disputed = self._disputed(nodes).withColumnRenamed("path", "parent")
            if disputed.isEmpty():
                return self.levels[-1].limit(0)
            is_child = F.substring_index("path", "/", depth) == F.col("parent")
            nodes = children.join(disputed, is_child, "left_semi")
        return materialize_as_files(
            nodes.join(self._disputed(nodes), "path", "left_semi")
        )

    def _disputed(self, nodes: DataFrame) -> DataFrame:
        by_path = nodes.groupBy("path").agg(F.collect_list("digest").alias("digests"))
        expected = F.array_repeat(F.col("digests")[0], len(self.replicas))
        return materialize_as_files(
            by_path.filter(F.col("digests") != expected).select("path")
        )

    def findings(self) -> DataFrame:
        """Return one row for each location where a replica differs from the expected content.

        The expected content is chosen by plurality vote, with the count reported in `votes`.
        Unreadable bytes win only if there is no alternative. Ties prefer a present record over an
        absent one, then the first replica. The `finding` is `altered`, `missing`, `unexpected`, or
        `moved` to the offset `found_at`.
        """
        disputed = self.disputed_extents()
        keys = ["replica", "archive"]
        first_offsets = disputed.groupBy(*keys, "digest").agg(
            F.min("offset").alias("found_at")
        )
        mismatches = materialize_as_files(
            self._departures(disputed)
            .withColumn("digest", F.col("expected.digest"))
            .join(first_offsets, [*keys, "digest"], "left")
        )
        move_targets = mismatches.select(
            *keys, F.col("found_at").alias("offset")
        ).distinct()
        move_targets = move_targets.withColumn("arrived", F.lit(True))
        annotated = mismatches.join(move_targets, [*keys, "offset"], "left")

        is_unmatched = F.col("found").isNotNull() & F.col("arrived").isNull()
        finding = (
            F.when(F.col("found_at").isNotNull(), "moved")
            .when(
                F.col("expected").isNotNull(),
                F.when(is_unmatched, "altered").otherwise("missing"),
            )
            .when(is_unmatched, "unexpected")
        )
        extent = F.coalesce("expected", "found")
        return annotated.filter(finding.isNotNull()).select(
            *keys,
            "offset",
            *(
                extent[name].alias(name)
                for name in ("length", "record_id", "target_uri")
            ),
            finding.alias("finding"),
            "found_at",
            "votes",
            F.lower(F.hex("expected.digest")).alias("expected_sha256"),
            F.lower(F.hex("found.digest")).alias("found_sha256"),
        )

    def _departures(self, disputed: DataFrame) -> DataFrame:
        """Return the `found` and `expected` extents for each location and mismatched replica.

        An absent extent is null.
        """
        by_replica = F.map_from_entries(
            F.collect_set(F.struct("replica", F.struct(*_EXTENT_COLUMNS)))
        )
        copies = F.array(*(by_replica[name] for name in self.replicas))

        def build_sort_key(copy: Column, replica_index: Column) -> Column:
            matches = F.filter(
                "copies", lambda other: other["digest"].eqNullSafe(copy["digest"])
            )
            return F.struct(
                F.coalesce(copy["readable"], F.lit(True)).alias("credible"),
                F.size(matches).alias("votes"),
                copy.isNotNull().alias("present"),
                (-replica_index).alias("trust"),
                copy.alias("expected"),
            )

        return (
            disputed.groupBy("archive", "offset")
            .agg(copies.alias("copies"))
            .withColumn("winner", F.array_max(F.transform("copies", build_sort_key)))
            .select("*", "winner.expected", "winner.votes")
            .select("*", F.posexplode("copies").alias("seat", "found"))
            .filter(~F.col("found.digest").eqNullSafe(F.col("expected.digest")))
            .withColumn("replica", F.lit(list(self.replicas))[F.col("seat")])
        )


def audit_replicas(
    spark: SparkSession,
    folders: Mapping[str, str],
    range_bytes: Sequence[int] = RANGE_BYTES,
) -> DataFrame:
    """Locate corruption across named replica folders that should contain the same WARC files.

    Returns `MerkleForest.findings`, which is empty if the replicas are identical or all empty. If a
    file is absent or empty, all its records are reported as missing. Records are compared in full,
    duplicates are distinguished by location, and absent header fields are null. Corruption shared
    by all replicas is not reported; `read_extents` marks it as unreadable.
    """
    extents = {name: read_extents(spark, folder) for name, folder in folders.items()}
    return MerkleForest.build(extents, range_bytes).findings()
