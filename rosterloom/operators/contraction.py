"""Graph contraction helpers for merging nodes and tracking them across iterations.

A node mapping assigns every ``node`` in a graph its ID after contraction, ``merged``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, struct

from rosterloom.operators.skew import HotKeys, lookup


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return a two-column edge list in both directions, as ``node`` and ``neighbour``."""
    forward = struct("node", "neighbour")
    reverse = struct(col("neighbour").alias("node"), col("node").alias("neighbour"))
    return edges.toDF("node", "neighbour").select(inline(array(forward, reverse)))


def rename_ends(links: DataFrame, renaming: DataFrame, hubs: HotKeys) -> DataFrame:
    """Remap both endpoints of each edge, keeping other columns. ``hubs`` holds the hot nodes."""
    passthrough_cols = [
        name for name in links.columns if name not in ("node", "neighbour")
    ]
    # Each pass remaps one endpoint and reverses the edge, so two passes remap both.
    for _ in range(2):
        reversed_edges = hubs.join(links, renaming).select(
            "neighbour", "merged", *passthrough_cols
        )
        links = reversed_edges.toDF("node", "neighbour", *passthrough_cols)
    return links


def compose_mappings(mappings: Sequence[DataFrame]) -> DataFrame:
    """Compose successive node mappings into one, working backwards from the last and smallest."""
    *earlier, composed = mappings
    for mapping in reversed(earlier):
        joined = lookup(mapping, composed.toDF("merged", "final"), ["merged"], "left")
        composed = joined.select("node", coalesce("final", "merged").alias("merged"))
    return composed
