"""Entry points that run the network analyses on the stored tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterloom.network import communities, distance, influence, overlap
from rosterloom.network.edges import teaching_edges
from rosterloom.schema import EVENTS, MEMBERSHIPS
from rosterloom.sources.dataset import read_stored


def co_faculty_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of professionals who share at least two events."""
    return overlap.find_co_faculty_pairs(_read_edges(spark, data_dir))


def sponsor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of sponsors that share faculty."""
    return overlap.sponsor_overlap(
        _read_edges(spark, data_dir), read_stored(spark, data_dir, EVENTS)
    )


def faculty_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank centrality of each person and event in the teaching network."""
    return influence.compute_influence(_read_edges(spark, data_dir))


def faculty_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's hop distance from the faculty of the largest event."""
    edges = _read_edges(spark, data_dir)
    distances = distance.compute_hop_distances(
        edges, distance.find_largest_faculty(edges)
    )
    return distances.withColumnRenamed("person", "profile_id")


def faculty_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's community, with its top topics and sponsors."""
    assignments = communities.assign_communities(_read_edges(spark, data_dir))
    return communities.describe_communities(
        assignments, read_stored(spark, data_dir, EVENTS)
    )


def _read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return teaching_edges(read_stored(spark, data_dir, MEMBERSHIPS))
