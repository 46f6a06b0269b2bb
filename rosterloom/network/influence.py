"""PageRank on the teaching network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rosterloom.network.edges import build_indexed_graph
from rosterloom.operators.skew import HotKeys
from rosterloom.workspace import materialize

# Checkpoint scores at this interval to limit plan size and recomputation after executor loss.
_STEPS_PER_CHECKPOINT = 5


def compute_influence(
    edges: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each node's ``degree`` and PageRank ``score``. Scores start at 1 and average 1."""
    graph = build_indexed_graph(edges)
    directed_edges = (
        graph.edges.select("person", "event", "person_degree")
        .union(graph.edges.select("event", "person", "event_degree"))
        .toDF("node", "receiver", "degree")
    )
    scores = graph.nodes.select("node", lit(1.0).alias("score"))
    incoming_score = F.sum(col("score") / col("degree"))
    with HotKeys(directed_edges, ["node"]).pinned(directed_edges) as join_edges:
        for step in range(1, steps + 1):
            scores = (
                join_edges(scores)
                .groupBy(col("receiver").alias("node"))
                .agg((1 - damping + damping * incoming_score).alias("score"))
            )
            if step % _STEPS_PER_CHECKPOINT == 0 or step == steps:
                scores = materialize(scores)
    return graph.nodes.join(scores, "node").select(
        "node_kind", "node_id", "degree", "score"
    )
