"""Breadth-first search through the teaching network."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, lit

from rosterloom import files
from rosterloom.operators.skew import HotKeys
from rosterloom.workspace import new_scratch_path

_LEVEL_SCHEMA = "person string, hops int, introduced_by string"


def find_largest_faculty(edges: DataFrame) -> DataFrame:
    """Return the faculty of the largest event, breaking ties by the lowest event key."""
    largest_event = (
        edges.groupBy("event").count().orderBy(desc("count"), "event").limit(1)
    )
    return edges.join(broadcast(largest_event), "event").select("person")


def compute_hop_distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each ``person`` with their minimum number of ``hops`` from anyone in ``sources``.

    A hop connects two people who share an event. ``introduced_by`` is the lowest key among the
    neighbours one hop closer to the sources. Both columns are null for unreachable people. The
    search runs until the frontier is empty and writes each level once.
    """
    spark = edges.sparkSession
    levels_dir = new_scratch_path(spark, "levels")

    def read_levels(first: int, last: int) -> DataFrame:
        paths = [
            files.literal(f"{levels_dir}/{hops}")
            for hops in range(max(first, 0), last + 1)
        ]
        return spark.read.schema(_LEVEL_SCHEMA).parquet(*paths)

    discovered = sources.select(
        "person", lit(None).cast("string").alias("introduced_by")
    ).distinct()
    with (
        HotKeys(edges, ["person"]).pinned(edges) as join_on_person,
        HotKeys(edges, ["event"]).pinned(edges) as join_on_event,
    ):
        for hops in count():
            discovered.withColumn("hops", lit(hops)).write.parquet(
                f"{levels_dir}/{hops}"
            )
            frontier = read_levels(hops, hops).select("person")
            if frontier.isEmpty():
                break
            predecessors = (
                join_on_person(frontier)
                .groupBy("event")
                .agg(F.min("person").alias("host"))
            )
            # Visited neighbours of the frontier can only be in the current or previous level.
            discovered = (
                join_on_event(predecessors)
                .groupBy("person")
                .agg(F.min("host").alias("introduced_by"))
                .join(read_levels(hops - 1, hops), "person", "left_anti")
            )
    return (
        edges.select("person").distinct().join(read_levels(0, hops), "person", "left")
    )
