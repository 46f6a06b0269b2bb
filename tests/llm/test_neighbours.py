"""Tests for nearest-neighbour search against an exhaustive reference search."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from rosterloom.llm import neighbours, queries
from rosterloom.llm.kmeans_tree import KMeansTree, l2_normalize
from rosterloom.llm.neighbours import SearchConfig, build_index, nearest_neighbours
from rosterloom.sources.dataset import read_table
from tests.support.compare import records, tuples

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def search(spark, rows, query_filter="true", k=5, config=SearchConfig()):
    vectors = spark.createDataFrame(rows, VECTORS_SCHEMA).withColumn(
        "leaf", lit("other")
    )
    return nearest_neighbours(
        build_index(vectors, config), vectors.filter(query_filter), k, config
    )


def compute_recall(results, vectors):
    """Return recall@5, asserting that the scores and ranks in the results are exact."""
    unit_vectors, hits = l2_normalize(vectors), []
    for query_id in {row["query_id"] for row in results}:
        query_results = sorted(
            (row for row in results if row["query_id"] == query_id),
            key=lambda r: r["rank"],
        )
        cosines = unit_vectors @ unit_vectors[query_id]
        cosines[query_id] = -2
        scores = [row["score"] for row in query_results]
        assert [row["rank"] for row in query_results] == [1, 2, 3, 4, 5]
        assert scores == sorted(scores, reverse=True)
        assert scores == pytest.approx(
            [cosines[row["vec_id"]] for row in query_results], abs=1e-12
        )
        hits += [score >= np.sort(cosines)[-5] - 1e-12 for score in scores]
    return np.mean(hits)


@pytest.fixture
def scored(monkeypatch):
    """Record the number of query-vector pairs scored by each search in the test."""

    def spy_tiles(probes, candidates, *args):
        counts.append(probes.join(candidates, "leaf").count())
        return tiles(probes, candidates, *args)

    counts, tiles = [], neighbours.tiles
    monkeypatch.setattr(neighbours, "tiles", spy_tiles)
    return counts


def test_traversal_starts_at_assigned_leaf_and_visits_every_leaf():
    sample = l2_normalize(np.random.default_rng(0).normal(size=(500, 8)))
    tree = KMeansTree.fit(
        np.vstack([sample, [sample[0]] * 300]), branching=4, leaf_size=10, seed=0
    )
    leaves = tree.leaves_of(sample)
    for vector, leaf in zip(sample[:50], leaves):
        order, distance_ratios = zip(*tree.best_bins_first(vector))
        assert order[0] == leaf and sorted(order) == sorted(set(leaves))
        assert distance_ratios[0] == 0 and all(
            0 < ratio < np.inf for ratio in distance_ratios[1:]
        )


@pytest.mark.parametrize(("target", "highest"), [(0.5, 0.8), (0.96, 1)])
def test_recall_tracks_target(spark, target, highest):
    vectors = np.random.default_rng(1).normal(size=(3_000, 12))
    config = SearchConfig(
        target, sample_rows=1_000, calibration_queries=150, leaf_rows=40, branching=4
    )
    results = records(
        search(spark, list(enumerate(vectors.tolist())), "vec_id % 10 = 0", 5, config)
    )
    assert len(results) == 1_500
    assert target - 0.04 <= compute_recall(results, vectors) <= highest


def test_search_groups_vectors_by_dimension_and_prunes_candidates(spark, scored):
    def generate_clusters(count, dim):
        centres = rng.normal(size=(count // 30, dim))
        return np.repeat(centres, 30, axis=0) + 0.25 * rng.normal(size=(count, dim))

    rng = np.random.default_rng(2)
    high_dim = generate_clusters(3_000, 16)
    low_dim = generate_clusters(1_500, 12)
    rows = [
        *enumerate(high_dim.tolist() + low_dim.tolist()),
        (9_000, [1.0]),
        (9_001, [2.0]),
    ]
    small_leaf_config = SearchConfig(sample_rows=2_000, leaf_rows=40)
    results = records(search(spark, rows, "vec_id % 20 = 0", 5, small_leaf_config))

    low_dim_results = [
        row | {name: row[name] - len(high_dim) for name in ("query_id", "vec_id")}
        for row in results
        if len(high_dim) <= row["query_id"] < 9_000
    ]
    assert len(results) == 5 * 4_500 // 20 + 1
    assert (
        compute_recall(
            [row for row in results if row["query_id"] < len(high_dim)], high_dim
        )
        >= 0.9
    )
    assert compute_recall(low_dim_results, low_dim) >= 0.9
    assert scored[0] < 0.15 * (len(high_dim) ** 2 + len(low_dim) ** 2) / 20


def test_probing_stops_earlier_in_tight_clusters(spark, scored, monkeypatch):
    rng = np.random.default_rng(3)
    centres = np.repeat(rng.normal(size=(60, 32)), 100, axis=0)
    spreads = np.repeat(rng.choice([0.2, 1.2], 60, p=[0.7, 0.3]), 100)
    vectors = centres + spreads[:, None] * rng.normal(size=centres.shape)
    rows = list(enumerate(vectors.tolist()))
    config = SearchConfig(calibration_queries=200, leaf_rows=100)

    assert (
        compute_recall(
            records(search(spark, rows, "vec_id % 10 = 0", 5, config)), vectors
        )
        >= 0.92
    )
    monkeypatch.setattr(neighbours, "_POWERS", (0,))
    search(spark, rows, "vec_id % 10 = 0", 5, config)
    n_scored_adaptive, n_scored_fixed = scored
    assert n_scored_adaptive < 0.6 * n_scored_fixed


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
        [1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 100),
        (None, [1.0, 0.0]),
        (50, [3e200, 4e200]),
        (2, [1.0, 0.0]),
    ]
    rows += [(vec_id, [1.0, 0.0]) for vec_id in range(1, 40)] + [(2, [3.0, 4.0])]
    assert tuples(search(spark, rows, "vec_id IN (1, 39) OR vec_id >= 50", k=2)) == [
        (1, 1, 2, 1),
        (1, 2, 3, 1),
        (39, 1, 1, 1),
        (39, 2, 2, 1),
        (50, 1, 1, pytest.approx(0.6)),
        (50, 2, 2, pytest.approx(0.6)),
    ]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([(1, [1.0]), (2, [-2.0])], [(1, 1, 2, -1), (2, 1, 1, -1)])],
)
def test_returns_all_candidates_when_fewer_than_k(spark, rows, expected):
    assert tuples(search(spark, rows)) == expected


def test_query_returns_neighbours_for_every_fiftieth_row(spark, medium_dir):
    rows = records(read_table(spark, medium_dir, "embeddings").orderBy("vec_id"))
    results = records(queries.nearest_neighbours(spark, medium_dir))
    assert {row["query_id"] for row in results} == set(range(0, len(rows), 50))
    assert compute_recall(results, np.array([row["embedding"] for row in rows])) >= 0.9
