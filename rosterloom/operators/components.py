"""Connected components by iterative graph contraction.

Each iteration maps every node to the node with the lowest hash among itself and its neighbours,
then drops the resulting self-loops. The graph shrinks with every iteration and small components
collapse immediately; even a long chain needs only a logarithmic number of iterations. Based on
Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, struct, xxhash64

from rosterloom.operators.contraction import (
    symmetrize_edges,
    compose_mappings,
    rename_ends,
)
from rosterloom.operators.skew import HotKeys, lookup, with_group_aggregates
from rosterloom.workspace import materialize_with_cleanup, materialize


def link_by_shared_token(df: DataFrame, node_col: str, token_col: str) -> DataFrame:
    """Connect nodes that share a token in a star, with one edge per node rather than per pair."""
    node_tokens = materialize(df.select(node_col, token_col).dropna().distinct())
    with_centre = with_group_aggregates(
        node_tokens, [token_col], F.min(_node_rank(node_col)).node.alias("centre")
    )
    return with_centre.select(node_col, "centre")


def with_components(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column identifying the connected component of each row's node.

    ``edges`` is an undirected two-column edge list. ``df`` is read twice.
    """
    labelled = lookup(
        df, connected_components(edges).toDF(node_col, "component"), [node_col], "left"
    )
    return labelled.withColumn("component", coalesce("component", node_col))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``component``, identified by a member node."""
    return materialize_with_cleanup(edges.sparkSession, lambda: _contract_graph(edges))


def _contract_graph(input_edges: DataFrame) -> DataFrame:
    representative = F.min(
        least(_node_rank("node"), _node_rank("neighbour"))
    ).node.alias("merged")
    edges = _build_undirected_edges(input_edges)
    mappings = []
    while True:
        mappings.append(materialize(edges.groupBy("node").agg(representative)))
        canonical_edges = edges.filter(col("node") < col("neighbour"))
        edges = _build_undirected_edges(
            rename_ends(canonical_edges, mappings[-1], HotKeys(edges, ["node"]))
        )
        if edges.isEmpty():
            return compose_mappings(mappings).toDF("node", "component")


def _node_rank(node_col: str) -> Column:
    return struct(xxhash64(node_col).alias("rank"), col(node_col).alias("node"))


def _build_undirected_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        symmetrize_edges(edges).filter(col("node") != col("neighbour")).distinct()
    )
