"""Detect communities of people who mostly teach together, using greedy modularity merging.

Each event starts as a community, and each person is assigned to their smallest event, which is the
most informative. In each iteration, every community selects the neighbour with the highest
modularity gain and merges into it if that neighbour is larger and has not proposed a merge itself.
Iteration stops when no merge improves modularity. Modularity discounts the edges expected from size
alone, so a large event or a placeholder name does not collapse the graph into one community. After
initialization, all work runs on the contracted community graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_list,
    count,
    desc,
    lit,
    sort_array,
    struct,
    when,
)

from rosterloom.operators.contraction import (
    symmetrize_edges,
    compose_mappings,
    rename_ends,
)
from rosterloom.operators.ranking import top_rows
from rosterloom.operators.skew import HotKeys, lookup, with_group_aggregates
from rosterloom.reports.facts import event_facts
from rosterloom.workspace import materialize_with_cleanup, materialize


def assign_communities(edges: DataFrame) -> DataFrame:
    """Label each edge with its person's ``community_id`` and its ``event_community``.

    A community's ID is the key of its seed event, which always belongs to that community.
    """
    return materialize_with_cleanup(
        edges.sparkSession, lambda: _assign_edge_communities(edges)
    )


def describe_communities(
    assignments: DataFrame, events: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return one row per person with their community, its size and its top topics and sponsors.

    ``inside_share`` is the share of the person's events that belong to their community.
    ``top_topics`` and ``top_sponsors`` are sorted by descending count of member appearances.
    """
    is_internal = col("community_id") == col("event_community")
    people = materialize(
        assignments.groupBy(col("person").alias("profile_id"), "community_id").agg(
            count("*").alias("event_count"),
            avg(is_internal.cast("int")).alias("inside_share"),
        )
    )
    facts = event_facts(events).withColumnRenamed("member_of", "event")
    theme_counts = (
        lookup(assignments, facts, ["event"])
        .unpivot("community_id", ["topic", "sponsor"], "aspect", "theme")
        .dropna()
        .groupBy("community_id", "aspect", "theme")
        .count()
    )
    sorted_themes = sort_array(collect_list(struct("position", "theme"))).theme
    top_themes = (
        top_rows(
            theme_counts, ["community_id", "aspect"], [desc("count"), "theme"], top_n
        )
        .groupBy("community_id", "aspect")
        .agg(array_join(sorted_themes, "|").alias("themes"))
        .groupBy("community_id")
        .pivot("aspect", ["topic", "sponsor"])
        .agg(F.max("themes"))
        .toDF("community_id", "top_topics", "top_sponsors")
    )
    sizes = people.groupBy("community_id").agg(count("*").alias("community_size"))
    enriched = lookup(
        people, sizes.join(top_themes, "community_id", "left"), ["community_id"]
    )
    return enriched.select(
        *people.columns, "community_size", "top_topics", "top_sponsors"
    )


def _assign_edge_communities(edges: DataFrame) -> DataFrame:
    edges_with_size = with_group_aggregates(edges, ["event"], count("*").alias("size"))
    seeds = edges_with_size.groupBy("person").agg(
        F.min(struct("size", "event")).event.alias("home")
    )
    seeded_edges = materialize(lookup(edges, seeds, ["person"]))

    links = symmetrize_edges(seeded_edges.select("home", "event")).withColumn(
        "weight", lit(1)
    )
    total_weight = 2 * edges.count()
    mappings = []
    while True:
        links = materialize(
            links.groupBy("node", "neighbour").agg(F.sum("weight").alias("weight"))
        )
        hubs = HotKeys(links, ["node"])
        proposals = materialize(_find_best_merges(links, hubs, total_weight))
        moves = proposals.filter(col("node") != col("merged")).toDF(
            "merged", "leaves_for"
        )
        if moves.isEmpty():
            break
        target = when(col("leaves_for").isNull(), col("merged")).otherwise(col("node"))
        accepted = proposals.join(moves, "merged", "left").select(
            "node", target.alias("merged")
        )
        mappings.append(materialize(accepted))
        links = rename_ends(links, mappings[-1], hubs)

    final_mapping = materialize(compose_mappings(mappings or [proposals]))
    labelled = seeded_edges
    for seed_col, output_col in (
        ("home", "community_id"),
        ("event", "event_community"),
    ):
        labelled = HotKeys(seeded_edges, [seed_col]).join(
            labelled, final_mapping.toDF(seed_col, output_col)
        )
    return labelled.select("person", "event", "community_id", "event_community")


def _find_best_merges(links: DataFrame, hubs: HotKeys, total_weight: int) -> DataFrame:
    """Propose a merge target for each community. Its volume is the sum of its edge weights."""
    volumes = links.groupBy("node").agg(F.sum("weight").cast("double").alias("volume"))
    candidates = hubs.join(links, volumes).select(
        "neighbour", "node", "volume", "weight"
    )
    gain = col("weight") - col("volume") * col("partner_volume") / total_weight
    has_gain = (col("partner") != col("node")) & (gain > 0)
    is_larger = struct("best.partner_volume", "best.partner") > struct("volume", "node")
    return (
        hubs.join(
            candidates.toDF("node", "partner", "partner_volume", "weight"), volumes
        )
        .groupBy("node", "volume")
        .agg(
            F.max(when(has_gain, struct(gain, "partner", "partner_volume"))).alias(
                "best"
            )
        )
        .select("node", when(is_larger, col("best.partner")).otherwise(col("node")))
        .toDF("node", "merged")
    )
