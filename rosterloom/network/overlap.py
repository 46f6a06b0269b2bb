"""Find people who share events and sponsors that share faculty."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    least,
    struct,
    when,
)

from rosterloom.network.edges import NODE_KINDS, build_indexed_graph
from rosterloom.operators.skew import HotKeys, skew_join, lookup, with_group_aggregates
from rosterloom.workspace import materialize


def find_co_faculty_pairs(edges: DataFrame) -> DataFrame:
    """Return pairs of people who share at least two events, with their event counts.

    A self-join on event would be wasteful because most pairs share only one event. Two people with
    two shared events form a 4-cycle, and each cycle is found from its highest-degree node as two
    wedges (two-edge paths) to the opposite node (Chiba and Nishizeki, "Arboricity and subgraph
    listing algorithms", 1985). Wedges only visit lower-ranked nodes, so they fan out at a large
    event or a placeholder name only when they start from an even higher-ranked node.
    """
    graph = build_indexed_graph(edges)
    endpoints = ["top", "far"]
    wedges = with_group_aggregates(
        _find_ranked_wedges(graph.edges), endpoints, count("*").alias("paths")
    )
    cycles = materialize(wedges.filter(col("paths") > 1))

    pairs_from_people = cycles.filter("from_person").select(
        least(*endpoints).alias("a"),
        greatest(*endpoints).alias("b"),
        col("middle").alias("event"),
    )
    overlap_groups = _find_overlap_groups(cycles.filter("NOT from_person"))
    pairs_from_events = _generate_pairs(overlap_groups, ["event", "circle"], "middle")
    pairs = (
        pairs_from_people.unionByName(pairs_from_events.drop("circle"))
        .groupBy("a", "b")
        .agg(count_distinct("event").alias("shared_events"))
        .filter(col("shared_events") > 1)
    )
    node_attributes = graph.nodes.select("node", struct("node_id", "degree"))
    first = least("about_a", "about_b")
    second = greatest("about_a", "about_b")
    return _join_pair_attributes(pairs, node_attributes).select(
        first.node_id.alias("person_a"),
        second.node_id.alias("person_b"),
        "shared_events",
        first.degree.alias("events_a"),
        second.degree.alias("events_b"),
    )


def sponsor_overlap(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Return pairs of sponsors that share faculty, with the Jaccard index of their faculty sets.

    Every pair of a person's sponsors appears in the result, so no pruning is needed. Pairs are
    counted map-side, and a person with many sponsors is distributed across tasks.
    """
    sponsors = events.select(col("transaction_id").alias("event"), "sponsor").dropna()
    faculty = materialize(
        lookup(edges, sponsors, ["event"]).select("person", "sponsor").distinct()
    )
    pairs = _generate_pairs(faculty, ["person"], "sponsor").groupBy("a", "b").count()
    shared_count = col("count")
    size_a = col("about_a")
    size_b = col("about_b")
    return _join_pair_attributes(pairs, faculty.groupBy("sponsor").count()).select(
        col("a").alias("sponsor_a"),
        col("b").alias("sponsor_b"),
        shared_count.alias("shared_people"),
        size_a.alias("people_a"),
        size_b.alias("people_b"),
        (shared_count / (size_a + size_b - shared_count)).alias("jaccard"),
    )


def _find_ranked_wedges(edges: DataFrame) -> DataFrame:
    """Return the wedges (``top``, ``middle``, ``far``) in which ``top`` ranks highest by degree."""
    person, event = (
        struct(col(f"{kind}_degree").alias("degree"), col(kind).alias("node"))
        for kind in NODE_KINDS
    )
    # A node of degree 1 cannot be part of a cycle.
    edges = edges.filter(least("person_degree", "event_degree") > 1)
    first_hops = edges.select(
        greatest(person, event).alias("top"),
        least(person, event).node.alias("middle"),
        (person > event).alias("from_person"),
    )
    second_hops = edges.select("person", event).union(edges.select("event", person))
    wedges = skew_join(second_hops.toDF("middle", "far"), first_hops, ["middle"])
    return materialize(
        wedges.filter(col("far") < col("top")).select(
            col("top.node").alias("top"),
            "middle",
            col("far.node").alias("far"),
            "from_person",
        )
    )


def _find_overlap_groups(cycles: DataFrame) -> DataFrame:
    """Group the people in each ``event`` by the other event they share (``circle``).

    Every pair within a group belongs in the result. An event's groups are merged into one when
    they overlap so heavily that pairing them separately would produce more rows than pairing all
    their members, as with a standing committee.
    """
    memberships = cycles.select("top", "far", "middle", "paths")
    memberships = memberships.union(cycles.select("far", "top", "middle", "paths"))
    should_merge = F.sum("paths") > F.pow(count_distinct("middle"), 2)
    return materialize(
        with_group_aggregates(memberships, ["top"], should_merge.alias("overlapping"))
        .select(
            "top", when(col("overlapping"), col("top")).otherwise(col("far")), "middle"
        )
        .toDF("event", "circle", "middle")
        .distinct()
    )


def _generate_pairs(
    df: DataFrame, join_keys: Sequence[str], member_col: str
) -> DataFrame:
    left = df.withColumnRenamed(member_col, "a")
    right = df.withColumnRenamed(member_col, "b")
    return skew_join(left, right, join_keys).filter(col("a") < col("b"))


def _join_pair_attributes(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Look up ``a`` and ``b`` in a key-value table, adding ``about_a`` and ``about_b``."""
    enriched = pairs = materialize(pairs)
    for side in ("a", "b"):
        enriched = HotKeys(pairs, [side]).join(
            enriched, attributes.toDF(side, f"about_{side}")
        )
    return enriched
