"""Approximate nearest neighbour search by inner product, with calibrated recall.

A k-means tree is fitted on a bounded sample, and every vector is assigned to a leaf. Each query is
routed to the leaves selected by a best-bin-first traversal. Adjacent leaves are grouped into cells,
and each cell's queries and vectors are cogrouped into tiles of bounded size, regardless of skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmart.llm.columns import deterministic_uniform
from tillmart.llm.kmeans_tree import KMeansTree
from tillmart.llm.tasks import map_batches
from tillmart.session import materialize_as_files, shuffle_partitions

_CELL_LEAVES = 128
_ROUTED_PER_BATCH = 64
# Approximate limit on how many of a query's partial results are merged at once.
_FAN_IN = 256
_WIDENING = 1.1

_TILE = ("cell", "part", "lane")
_FOUND = "query_id long, slot long, found array<struct<loss: double, vec_id: long, leaf: int>>"


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.isnotnull("vec_id") & is_finite & F.exists(vector, lambda value: value != 0)
    )
    return vectors.filter(is_valid).select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )


def _deduplicate_by_id(vectors: DataFrame, dimensions: int) -> DataFrame:
    valid_df = vectors.filter(F.size("vector") == dimensions)
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _sample_rows(rows: DataFrame, count: int, seed: int) -> DataFrame:
    """Sample about `count` rows, or return all rows if there are fewer."""
    return rows.filter(
        deterministic_uniform(seed, "vec_id") < count / max(rows.count(), 1)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a float64 matrix. They keep their original precision until this point."""
    return np.asarray(pc.list_flatten(vectors), float).reshape(len(vectors), dimensions)


def _search_tile(
    queries: pa.Table, candidates: pa.Table, dimensions: int, k: int
) -> pa.Array:
    """Return each query's top `k` candidates from the leaves it visits."""
    candidates = candidates.sort_by("leaf")
    query_vecs = _to_matrix(queries["vector"], dimensions)
    candidate_vecs = _to_matrix(candidates["vector"], dimensions)
    ids = candidates["vec_id"].to_numpy()
    leaves = candidates["leaf"].to_numpy()
    routes = queries["leaves"].combine_chunks()
    visit_mask = np.zeros((_CELL_LEAVES, len(query_vecs)), bool)
    visit_mask[
        routes.flatten().to_numpy() % _CELL_LEAVES, routes.value_parent_indices()
    ] = True

    scores = np.full((len(query_vecs), len(candidate_vecs)), -np.inf)
    for leaf, start, count in zip(
        *np.unique(leaves, return_index=True, return_counts=True)
    ):
        query_mask = visit_mask[leaf % _CELL_LEAVES]
        leaf_slice = slice(start, start + count)
        scores[query_mask, leaf_slice] = (
            query_vecs[query_mask] @ candidate_vecs[leaf_slice].T
        )
    scores[queries["query_id"].to_numpy()[:, None] == ids] = -np.inf

    # Rounding error in a matrix product varies by position. Rescore all potential top-k candidates
    # with a fixed summation order so that identical vectors tie.
    kth = max(len(candidate_vecs) - k, 0)
    tol = (
        1e-12
        * np.linalg.norm(query_vecs, axis=1)
        * np.linalg.norm(candidate_vecs, axis=1).max()
    )
    threshold = np.partition(scores, kth, axis=1)[:, kth] - tol
    rows, columns = np.nonzero((scores >= threshold[:, None]) & (scores > -np.inf))
    losses = np.zeros(len(rows))
    for axis in range(dimensions):
        losses -= query_vecs[rows, axis] * candidate_vecs[columns, axis]

    order = np.lexsort((ids[columns], losses, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    hits = pa.StructArray.from_arrays(
        [losses[top_k], ids[columns[top_k]], leaves[columns[top_k]]],
        ["loss", "vec_id", "leaf"],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(rows[top_k], range(len(query_vecs) + 1)), hits
    )


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to visit per query and the recall measured against brute force."""

    visits: int
    recall: float


@dataclass(frozen=True)
class VectorIndex:
    """An index that assigns each valid (`vec_id`, `embedding`) row to a `leaf` of the `tree`.

    A row is excluded, both as a query and as a candidate, if its id is null or its vector is null,
    all zeros, not of the most common length, or has a null or non-finite component. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. Other columns are ignored.
    """

    tree: KMeansTree
    rows: DataFrame
    leaf_sizes: list[int]
    tile_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_rows: int = 32_768,
        branching: int = 16,
        leaf_rows: int = 12,
        tile_rows: int = 2_048,
        seed: int = 0,
    ) -> VectorIndex:
        """Fit the tree on about `sample_rows` vectors and assign every row to a leaf.

        The sample size bounds the tree size. A tile holds up to about `tile_rows` queries and the
        same number of vectors.
        """
        valid_df = _filter_valid_vectors(vectors)
        dimensions = (
            valid_df.agg(F.mode(F.size("vector"), deterministic=True)).first()[0] or 0
        )
        rows = materialize_as_files(_deduplicate_by_id(valid_df, dimensions))
        sample = _sample_rows(rows, sample_rows, seed).toArrow().sort_by("vec_id")
        tree = KMeansTree.fit(
            _to_matrix(sample["vector"], dimensions), branching, leaf_rows, seed
        )

        def assign_leaves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaves = tree.leaves_of(_to_matrix(batch["vector"], dimensions))
                yield batch.append_column("leaf", pa.array(leaves))

        indexed_df = materialize_as_files(
            map_batches(rows, assign_leaves, f"{rows.schema.toDDL()}, leaf int")
        )
        sizes = dict(indexed_df.groupBy("leaf").count().collect())
        leaf_sizes = [sizes.get(leaf, 0) for leaf in range(len(tree.leaf_numbers))]
        return cls(tree, indexed_df, leaf_sizes, tile_rows)

    @property
    def dimensions(self) -> int:
        return self.tree.centres.shape[1]

    def for_nearest(self, k: int) -> VectorIndex:
        """Return an index without the duplicate vectors that cannot appear in the top `k`.

        Ties go to the smaller id, so only the first `k` copies of a vector are needed, plus one in
        case the query is among them. Spark also applies this limit before the shuffle, so a
        heavily duplicated vector does not skew a single task.
        """
        window = Window.partitionBy("leaf", "vector").orderBy("vec_id")
        ranked_df = self.rows.withColumn("place", F.row_number().over(window))
        pruned_df = ranked_df.filter(F.col("place") <= k + 1).drop("place")
        return replace(self, rows=materialize_as_files(pruned_df))

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.95,
        probes: int = 256,
        seed: int = 1,
    ) -> Calibration:
        """Increase the leaves visited until a sample of about `probes` queries reaches `recall`.

        Ground truth comes from an exhaustive search of all leaves. Mean recall must meet the
        target with a margin of two standard errors.
        """
        valid_df = materialize_as_files(
            _deduplicate_by_id(_filter_valid_vectors(queries), self.dimensions)
        )
        sample_df = _sample_rows(valid_df, probes, seed)
        exact_df = self._nearest(sample_df, k, len(self.leaf_sizes)).select(
            "query_id", "found.leaf"
        )
        true_leaves = {
            query_id: leaves for query_id, leaves in exact_df.collect() if leaves
        }
        true_leaf_ranks = []
        for vec_id, vector in sorted(sample_df.collect()):
            if vec_id in true_leaves:
                rank_by_leaf = np.argsort(list(self.tree.best_bins(np.array(vector))))
                true_leaf_ranks.append(rank_by_leaf[true_leaves[vec_id]])

        visits = 1
        while True:
            recalls = np.array(
                [np.mean(ranks < visits) for ranks in true_leaf_ranks] or [1.0]
            )
            lower_bound = recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls))
            if lower_bound >= recall or visits >= len(self.leaf_sizes):
                return Calibration(visits, float(recalls.mean()))
            visits = min(math.ceil(visits * _WIDENING), len(self.leaf_sizes))

    def search(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Return each query's `k` nearest neighbours as `query_id`, `rank`, `vec_id` and `score`.

        Each query searches its top `visits` leaves, or more if needed to find `k` neighbours. If
        there are fewer than `k` candidates, all are returned. The row with the query's own id is
        excluded, and ties go to the smaller `vec_id`.
        """
        hits_df = self._nearest(
            _deduplicate_by_id(_filter_valid_vectors(queries), self.dimensions),
            k,
            visits,
        )
        return hits_df.select(
            "query_id", F.posexplode("found").alias("place", "hit")
        ).select(
            "query_id",
            (F.col("place") + 1).alias("rank"),
            "hit.vec_id",
            (0 - F.col("hit.loss")).alias("score"),
        )

    def _route(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Return one row per query and `cell`, with the `leaves` to search in that cell."""
        tree = self.tree
        sizes = self.leaf_sizes
        dimensions = self.dimensions

        def select_leaves(query: np.ndarray) -> list[int]:
            leaves, n_candidates = [], 0
            for leaf in tree.best_bins(query):
                leaves.append(leaf)
                n_candidates += sizes[leaf]
                if len(leaves) >= visits and n_candidates > k:
                    break
            return sorted(leaves)

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                indexed_queries = enumerate(_to_matrix(batch["vector"], dimensions))
                for chunk in batched(indexed_queries, _ROUTED_PER_BATCH):
                    routes = [
                        (row, cell, list(leaves))
                        for row, query in chunk
                        for cell, leaves in groupby(
                            select_leaves(query), lambda leaf: leaf // _CELL_LEAVES
                        )
                    ]
                    rows, cells, leaves = map(list, zip(*routes))
                    routed = batch.take(rows).append_column("cell", pa.array(cells))
                    yield routed.append_column(
                        "leaves", pa.array(leaves, pa.list_(pa.int32()))
                    )

        # Repartition explicitly: queries are small but CPU-heavy, so AQE would use too few tasks.
        df = queries.repartition(shuffle_partitions(queries.sparkSession))
        df = df.withColumnRenamed("vec_id", "query_id")
        return map_batches(
            df, route_batches, f"{df.schema.toDDL()}, cell long, leaves array<int>"
        )

    def _nearest(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Return one row per `query_id` with its neighbours in the `found` array, nearest first."""
        dimensions = self.dimensions
        routed_df = materialize_as_files(self._route(queries, k, visits))
        candidates_df = self.rows.withColumn(
            "cell", F.floor(F.col("leaf") / _CELL_LEAVES)
        )

        # Safe to broadcast: one row per cell, and the sample size bounds the number of cells.
        n_buckets = F.ceil(F.count("*") / self.tile_rows)
        grid_df = F.broadcast(
            materialize_as_files(
                candidates_df.groupBy("cell")
                .agg(n_buckets.alias("parts"))
                .join(routed_df.groupBy("cell").agg(n_buckets.alias("lanes")), "cell")
            )
        )

        def add_salt(
            rows: DataFrame, id_col: str, salt_col: str, replica_col: str
        ) -> DataFrame:
            salt = F.pmod(F.xxhash64(id_col), f"{salt_col}s").alias(salt_col)
            replica = F.explode(
                F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1)
            ).alias(replica_col)
            return rows.join(grid_df, "cell").select(*rows.columns, salt, replica)

        salted_queries_df = add_salt(
            routed_df, "query_id", salt_col="lane", replica_col="part"
        )
        salted_vectors_df = add_salt(
            candidates_df, "vec_id", salt_col="part", replica_col="lane"
        )

        def search_group(
            tile: tuple, tile_queries: pa.Table, candidates: pa.Table
        ) -> pa.Table:
            cell, part, _ = (key.as_py() for key in tile)
            if not (len(tile_queries) and len(candidates)):
                return pa.table({})
            hits = _search_tile(tile_queries, candidates, dimensions, k)
            slots = np.full(len(tile_queries), cell + part * n_cells)
            return pa.table(
                {"query_id": tile_queries["query_id"], "slot": slots, "found": hits}
            )

        n_cells = math.ceil(len(self.leaf_sizes) / _CELL_LEAVES)
        hits_df = (
            salted_queries_df.groupBy(*_TILE)
            .cogroup(salted_vectors_df.groupBy(*_TILE))
            .applyInArrow(search_group, _FOUND)
        )

        top_k = F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, k).alias(
            "found"
        )
        n_slots = n_cells + sum(self.leaf_sizes) // self.tile_rows
        while (n_slots := math.ceil(n_slots / _FAN_IN)) > 1:
            slot = F.pmod(F.xxhash64("slot"), n_slots).alias("slot")
            hits_df = hits_df.groupBy("query_id", slot).agg(top_k)
        return hits_df.groupBy("query_id").agg(top_k)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = 0.95
) -> DataFrame:
    """Index `vectors`, calibrate, and return `VectorIndex.search` results with `measured_recall`.

    Returns no rows if there are no valid queries or candidates.
    """
    index = VectorIndex.build(vectors).for_nearest(k)
    calibration = index.calibrate(queries, k, recall)
    hits_df = index.search(queries, k, calibration.visits)
    return hits_df.withColumn("measured_recall", F.lit(calibration.recall))
