"""Approximate nearest neighbour search by cosine similarity, calibrated to a target recall.

A k-means tree is fitted on a bounded sample and broadcast, and every vector is assigned to a leaf.
An exact search over a bounded sample of queries calibrates the probe cutoff. Each query then
selects leaves to probe based on its own distances, and is scored against their vectors in tiles of
bounded size.

Cosine similarity is undefined across dimensions, so each dimension has its own tree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    xxhash64,
)

from rosterloom.llm import tasks
from rosterloom.llm.arrays import concat_ranges, run_offsets
from rosterloom.llm.kmeans_tree import KMeansTree, l2_normalize
from rosterloom.operators.ranking import top_rows
from rosterloom.operators.skew import tiles
from rosterloom.workspace import materialize, materialize_with_metrics

_MATCHES_SCHEMA = "query_id long, vec_id long, leaf long, score double"

# Maximum query-vector or query-leaf pairs per block, and maximum rows on each side of a tile.
_BLOCK_PAIRS = 1 << 16
_TILE_ROWS = 4_096

# Distance exponents tried during calibration. With 0, all queries probe the same number of leaves.
_POWERS = (0, 1, 2, 4, 8)


@dataclass(frozen=True)
class SearchConfig:
    """Index and search settings.

    ``sample_rows`` caps the training sample, and ``calibration_queries`` caps the exact search.
    """

    target_recall: float = 0.96
    sample_rows: int = 32_768
    calibration_queries: int = 512
    leaf_rows: int = 1_024
    branching: int = 16
    seed: int = 0


@dataclass(frozen=True)
class TreesByDimension:
    """One k-means tree per dimension. A dimension missing from the sample gets a single leaf."""

    by_length: Mapping[int, KMeansTree]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id, which encodes the dimension to be unique across trees."""
        dim = vectors.shape[1]
        tree = self.by_length.get(dim)
        return (tree.leaves_of(vectors) if tree else np.zeros(len(vectors), int)) + (
            dim << 32
        )

    def best_bins_first(self, query: np.ndarray) -> Iterator[tuple[int, float]]:
        """Yield each leaf of the query's tree with its distance score, in best-bin-first order."""
        tree = self.by_length.get(len(query))
        traversal = (
            tree.best_bins_first(query / np.linalg.norm(query)) if tree else [(0, 0.0)]
        )
        return ((leaf + (len(query) << 32), distance) for leaf, distance in traversal)


@dataclass(frozen=True)
class _ProbeCutoff:
    """Early stopping rule: stop once a leaf's ``rank * distance**power`` exceeds ``limit``.

    A query inside a tight cluster stops immediately, while one between clusters probes more leaves.
    """

    power: int
    limit: float

    def leaves(
        self,
        traversal: Iterable[tuple[int, float]],
        leaf_rows: Mapping[int, int],
        min_rows: int,
    ) -> list[int]:
        """Return the leaves to probe, going past the cutoff if needed to cover ``min_rows``."""
        leaves, row_count, past_cutoff = [], 0, False
        for rank, (leaf, distance) in enumerate(traversal, 1):
            past_cutoff = past_cutoff or rank * distance**self.power > self.limit
            if past_cutoff and row_count >= min_rows:
                break
            leaves.append(leaf)
            row_count += leaf_rows.get(leaf, 0)
        return leaves


@dataclass(frozen=True)
class VectorIndex:
    """The broadcast trees and all valid vectors, as ``vec_id``, ``embedding`` and ``leaf``."""

    trees: Broadcast[TreesByDimension]
    rows: DataFrame


def build_index(
    vectors: DataFrame, config: SearchConfig = SearchConfig()
) -> VectorIndex:
    """Index the ``embedding`` of each ``vec_id``.

    A row is dropped if its id is null, or if its vector is null, zero or contains a null or
    non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. Other columns are ignored, and empty input produces an empty index.
    """
    valid_vectors, metrics = materialize_with_metrics(
        _select_valid_vectors(vectors), rows=count("*")
    )
    sample = _sample(valid_vectors, metrics["rows"], config.sample_rows)
    leaf_size = max(config.leaf_rows * sample.num_rows // max(metrics["rows"], 1), 2)
    fitted_trees = {
        dim: KMeansTree.fit(
            l2_normalize(_to_scaled_matrix(rows)),
            config.branching,
            leaf_size,
            config.seed,
        )
        for dim, rows in _group_by_dimension(sample).items()
    }
    trees = vectors.sparkSession.sparkContext.broadcast(TreesByDimension(fitted_trees))

    def assign_leaves(batches: tasks.Batches) -> Iterator[tasks.Columns]:
        for rows in (
            rows for batch in batches for rows in _group_by_dimension(batch).values()
        ):
            yield [*rows.columns, trees.value.leaves_of(_to_scaled_matrix(rows))]

    rows = tasks.map_partitions(
        valid_vectors, assign_leaves, f"{valid_vectors.schema.toDDL()}, leaf long"
    )
    return VectorIndex(trees, rows)


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries use the same columns, validation and deduplication as indexed vectors. A query never
    matches its own id, and gets fewer than ``k`` matches only if the index has too few vectors of
    its dimension. The score is the cosine similarity of the original vectors in double precision,
    and ties are broken by the smaller id.
    """
    queries = materialize(_select_valid_vectors(queries))
    # Among identical vectors, only the k + 1 smallest ids can ever appear in the results.
    top_duplicates = top_rows(index.rows, ["leaf", "embedding"], ["vec_id"], k + 1)
    candidates = materialize(top_duplicates.drop("position"))

    leaf_rows = dict(candidates.groupBy("leaf").count().collect())
    sample_queries = _group_by_dimension(
        _sample(queries, queries.count(), config.calibration_queries)
    )
    ground_truth = _exact_matches(candidates, sample_queries, k)
    cutoff = _calibrate_probe_cutoff(
        index.trees.value, leaf_rows, sample_queries, ground_truth, config.target_recall
    )
    probes = _build_probes(index.trees, leaf_rows, queries, cutoff, k + 1)

    def search_tile(query_rows: pa.Table, index_rows: pa.Table) -> pa.Table:
        return _search_top_k(query_rows, index_rows, k)

    left, right, keys = tiles(probes, candidates, ["leaf"], _TILE_ROWS)
    matches = (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(search_tile, _MATCHES_SCHEMA)
    )
    return _select_top_k(matches, k).select(
        "query_id", col("position").alias("rank"), "vec_id", "score"
    )


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    vec_id = col("vec_id").cast("long").alias("vec_id")
    valid_vectors = vectors.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_vectors.groupBy(vec_id).agg(F.min("embedding").alias("embedding"))


def _group_by_dimension(
    rows: pa.Table | pa.RecordBatch,
) -> dict[int, pa.Table | pa.RecordBatch]:
    dims = np.asarray(pc.list_value_length(rows["embedding"]))
    return {dim: rows.filter(dims == dim) for dim in np.unique(dims).tolist()}


def _sample(rows: DataFrame, row_count: int, most: int) -> pa.Table:
    """Hash-sample up to ``most`` of about ``row_count`` rows. A prefilter keeps the sort small."""
    hash_bucket = pmod(xxhash64("vec_id"), lit(max(row_count, 1)))
    return (
        rows.filter(hash_bucket < 2 * most)
        .orderBy(hash_bucket, "vec_id")
        .limit(most)
        .toArrow()
    )


def _exact_matches(
    candidates: DataFrame, sample_queries: Mapping[int, pa.Table], k: int
) -> pa.Table:
    """Find the exact nearest neighbours of a bounded sample of queries, keyed by dimension."""

    def search_partition(batches: tasks.Batches) -> Iterator[tasks.Columns]:
        for dim, index_rows in (
            item for batch in batches for item in _group_by_dimension(batch).items()
        ):
            if dim in sample_queries:
                top_matches = _search_top_k(
                    sample_queries[dim], pa.table(index_rows), k
                )
                yield from (
                    match_batch.columns for match_batch in top_matches.to_batches()
                )

    return _select_top_k(
        tasks.map_partitions(candidates, search_partition, _MATCHES_SCHEMA), k
    ).toArrow()


def _calibrate_probe_cutoff(
    trees: TreesByDimension,
    leaf_rows: Mapping[int, int],
    sample_queries: Mapping[int, pa.Table],
    ground_truth: pa.Table,
    target_recall: float,
) -> _ProbeCutoff:
    """Find each power's limit for ``target_recall`` and return the cutoff scoring fewest rows."""
    if not ground_truth.num_rows:
        return _ProbeCutoff(0, np.inf)
    query_ids = ground_truth["query_id"].to_numpy()
    true_leaves = ground_truth["leaf"].to_numpy()

    def iter_leaf_thresholds() -> Iterator[tuple[int, tuple[int, ...], np.ndarray]]:
        """Yield each query's id, its leaves and the minimum limit to probe each leaf, per power."""
        for rows in sample_queries.values():
            for query_id, query in zip(
                rows["vec_id"].to_pylist(), _to_scaled_matrix(rows)
            ):
                leaves, distances = zip(*trees.best_bins_first(query))
                thresholds = (
                    np.arange(1, len(leaves) + 1) * np.power.outer(distances, _POWERS).T
                )
                yield query_id, leaves, np.maximum.accumulate(thresholds, axis=1)

    required_limits = [
        thresholds[:, leaves.index(leaf)].copy()
        for query_id, leaves, thresholds in iter_leaf_thresholds()
        for leaf in true_leaves[query_ids == query_id].tolist()
    ]
    limits = np.quantile(
        required_limits, target_recall, axis=0, method="inverted_cdf"
    ) * (1 + 1e-9)
    rows_scored = sum(
        (thresholds <= limits[:, None])
        @ np.array([leaf_rows.get(leaf, 0) for leaf in leaves])
        for _, leaves, thresholds in iter_leaf_thresholds()
    )
    best_idx = rows_scored.argmin()
    return _ProbeCutoff(_POWERS[best_idx], float(limits[best_idx]))


def _build_probes(
    trees: Broadcast[TreesByDimension],
    leaf_rows: Mapping[int, int],
    queries: DataFrame,
    cutoff: _ProbeCutoff,
    min_rows: int,
) -> DataFrame:
    """Return one row per query and probed ``leaf``."""

    def select_leaves(query: np.ndarray) -> list[int]:
        return cutoff.leaves(trees.value.best_bins_first(query), leaf_rows, min_rows)

    def route_queries(batches: tasks.Batches) -> Iterator[tasks.Columns]:
        for rows in (
            rows for batch in batches for rows in _group_by_dimension(batch).values()
        ):
            start = 0
            for chunk in tasks.batch_by_size(
                map(select_leaves, _to_scaled_matrix(rows)),
                lambda leaves: 8 * len(leaves),
            ):
                yield [*rows.slice(start, len(chunk)).columns, chunk]
                start += len(chunk)

    routed_queries = tasks.map_partitions(
        queries, route_queries, f"{queries.schema.toDDL()}, leaf array<long>"
    )
    return materialize(routed_queries).withColumn("leaf", explode("leaf"))


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    return top_rows(matches, ["query_id"], [desc("score"), "vec_id"], k)


def _search_top_k(query_rows: pa.Table, index_rows: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` matches for each query.

    Candidates are shortlisted by matrix product, then rescored pairwise so that identical vectors
    get exactly the same score.
    """
    queries = _to_scaled_matrix(query_rows)
    vectors = _to_scaled_matrix(index_rows)
    query_ids = query_rows["vec_id"].to_numpy()
    vec_ids = index_rows["vec_id"].to_numpy()
    unit_vectors = l2_normalize(vectors).T
    block_size = max(_BLOCK_PAIRS // max(len(vectors), 1), 1)
    results = [(query_ids[:0], np.arange(0), np.zeros(0))]
    for start in range(0, len(queries) if len(vectors) else 0, block_size):
        block = queries[start : start + block_size]
        block_ids = query_ids[start : start + block_size]
        approx_scores = np.where(
            block_ids[:, None] == vec_ids, -np.inf, l2_normalize(block) @ unit_vectors
        )
        kth = -min(k, len(vectors))
        query_idx, vec_idx = np.nonzero(
            approx_scores > np.partition(approx_scores, kth, axis=1)[:, [kth]] - 1e-9
        )
        left, right = block[query_idx], vectors[vec_idx]
        norms = np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
        score = (left * right).sum(axis=1) / norms
        order = np.lexsort((vec_ids[vec_idx], -score, query_idx))
        top_k = order[concat_ranges(0, np.diff(run_offsets(query_idx))) < k]
        results.append((block_ids[query_idx[top_k]], vec_idx[top_k], score[top_k]))
    query_id, vec_idx, score = map(np.concatenate, zip(*results))
    leaf = index_rows["leaf"].take(vec_idx)
    return pa.table(
        {"query_id": query_id, "vec_id": vec_ids[vec_idx], "leaf": leaf, "score": score}
    )


def _to_scaled_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Stack same-dimension vectors as float64, scaled by powers of two so squares can't overflow."""
    dim = len(rows["embedding"][0]) if len(rows) else 1
    values = np.asarray(pc.list_flatten(rows["embedding"]), np.float64).reshape(-1, dim)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
