"""Edge lists for the teaching network."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, monotonically_increasing_id

from rosterloom.operators.skew import HotKeys
from rosterloom.schema import PROFILE_ID
from rosterloom.workspace import materialize

NODE_KINDS = ("person", "event")


def teaching_edges(memberships: DataFrame) -> DataFrame:
    """Materialize the distinct pairs of ``person`` (profile key) and ``event`` (event key)."""
    return materialize(
        memberships.select(PROFILE_ID, "member_of")
        .toDF(*NODE_KINDS)
        .dropna()
        .distinct()
    )


class IndexedGraph(NamedTuple):
    """The network with 8-byte indices instead of 64-character keys, for shuffle-heavy jobs.

    ``nodes`` has ``node_kind``, ``node_id``, ``degree`` and the index ``node``, which is unique
    across both kinds. ``edges`` has the indices ``person`` and ``event``, plus ``person_degree``
    and ``event_degree``. Indices vary between runs, so results must not depend on their order.
    """

    nodes: DataFrame
    edges: DataFrame


def build_indexed_graph(edges: DataFrame) -> IndexedGraph:
    """Assign a numeric index to each node of the materialized teaching edges."""
    nodes = materialize(
        edges.unpivot([], list(NODE_KINDS), "node_kind", "node_id")
        .groupBy("node_kind", "node_id")
        .agg(count("*").alias("degree"))
        .withColumn("node", monotonically_increasing_id())
    )
    indexed_edges = edges
    for kind in NODE_KINDS:
        node_indices = nodes.filter(col("node_kind") == kind).select(
            "node_id", "node", "degree"
        )
        indexed_edges = (
            HotKeys(edges, [kind])
            .join(indexed_edges, node_indices.toDF(kind, "node", f"{kind}_degree"))
            .drop(kind)
            .withColumnRenamed("node", kind)
        )
    return IndexedGraph(nodes, materialize(indexed_edges))
