"""Link similar members within groups without materializing all pairs.

Each task emits one link per member, to the first member of its component. This is enough to
recover the connected components, and keeps the output linear even if a group is one large clique.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from rosterloom.llm import tasks
from rosterloom.llm.arrays import run_offsets
from rosterloom.operators.components import connected_components
from rosterloom.operators.skew import get_shuffle_partitions, with_group_aggregates
from rosterloom.workspace import materialize

# Takes two arrays of row indices and returns a mask of the linked pairs.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


class UnionFind:
    """Disjoint sets of rows. ``roots`` maps each row to the first row of its set."""

    def __init__(self, sides: np.ndarray) -> None:
        """Rows with equal ``sides`` are never compared, because another task handles those pairs."""
        self.sides = sides
        self.roots = np.arange(len(sides))

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of each pair of rows."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def connect(
        self, rows: np.ndarray, buckets: np.ndarray, is_linked: PairPredicate
    ) -> None:
        """Merge all linked ``rows`` that share a bucket. ``buckets`` must be sorted.

        All buckets are processed together, comparing rows at increasing lags. Pairs that are already
        connected are skipped, and a bucket is dropped as soon as it forms a single set.
        """
        lag = 1
        while len(rows) > lag:
            left, right = rows[:-lag], rows[lag:]
            candidate_pairs = np.flatnonzero(
                (buckets[:-lag] == buckets[lag:])
                & (self.roots[left] != self.roots[right])
                & (self.sides[left] != self.sides[right])
            )
            matches = candidate_pairs[
                is_linked(left[candidate_pairs], right[candidate_pairs])
            ]
            self.unite(left[matches], right[matches])

            lag += 1
            offsets = run_offsets(buckets)
            roots = self.roots[rows]
            starts, sizes = offsets[:-1], np.diff(offsets)
            has_multiple_sets = np.minimum.reduceat(
                roots, starts
            ) < np.maximum.reduceat(roots, starts)
            is_active = np.repeat(has_multiple_sets & (sizes > lag), sizes)
            rows = rows[is_active]
            buckets = buckets[is_active]


# Given a batch and the offsets of its tiles, connects the linked rows of each tile.
TileSearch = Callable[[pa.RecordBatch, np.ndarray, UnionFind], None]


def link_groups(
    members: DataFrame, block_fraction: Column, search: TileSearch
) -> DataFrame:
    """Return ``node``-to-``root`` links connecting the matches ``search`` finds in each ``group``.

    ``members`` is read several times, and ``block_fraction`` is the fraction of a block that one
    member occupies. Oversized groups are split into blocks, with one pivot member replicated to all
    of them, so members connected to the pivot are also connected to each other. Only the remaining
    (loose) members are then compared with all other blocks, one block pair per task. No link is
    lost, and no task holds more than two blocks.
    """
    pivot = min_by("node", xxhash64("group", "node"))
    oversized_groups = materialize(
        members.groupBy("group")
        .agg(ceil(F.sum(block_fraction)).alias("blocks"), pivot.alias("pivot"))
        .filter(col("blocks") > 1)
    )
    if oversized_groups.isEmpty():
        unsplit_members = members.withColumns({"tile": lit(0), "side": col("node")})
        return _search_tiles(unsplit_members, search)

    is_pivot = col("node") == col("pivot")
    hashed_block = array(coalesce(_hash_block(col("blocks")), lit(0)))
    blocks = when(is_pivot, _index_range(col("blocks"))).otherwise(hashed_block)
    tiled_members = members.join(oversized_groups, "group", "left").withColumn(
        "tile", explode(blocks)
    )
    links = materialize(
        _search_tiles(tiled_members.withColumn("side", col("node")), search, is_pivot)
    )

    pivot_links = links.join(oversized_groups, "group").filter(
        col("root") == col("pivot")
    )
    core_nodes = (
        pivot_links.select("group", "node")
        .union(oversized_groups.select("group", "pivot"))
        .distinct()
    )
    split_members = members.join(oversized_groups, "group", "left_semi").join(
        core_nodes.withColumn("core", lit(True)), ["group", "node"], "left"
    )
    cross_block_links = _search_tiles(
        _assign_tiles(materialize(split_members), block_fraction), search
    )
    return links.union(cross_block_links)


def smallest_reachable(links: DataFrame, task_links: int) -> DataFrame:
    """Label each linked ``node`` with the smallest node of its connected ``component``.

    Uses distributed graph contraction, unless a count shows at most ``task_links`` links. A graph
    that small is resolved in a single task, which avoids dozens of shuffles.
    """
    links = materialize(links.drop("group").distinct())
    if links.count() <= task_links:
        return tasks.map_partitions(
            links.coalesce(1), _resolve_components, "node long, component long"
        )
    labelled_nodes = materialize(connected_components(links).toDF("node", "label"))
    return with_group_aggregates(
        labelled_nodes, ["label"], F.min("node").alias("component")
    ).drop("label")


def _assign_tiles(members: DataFrame, block_fraction: Column) -> DataFrame:
    """Replicate members to each of their block pairs that has a loose block (numbered first)."""
    is_loose = col("core").isNull()
    n_loose = col("loose_blocks")
    n_core = col("core_blocks")
    block_counts = members.groupBy("group").agg(
        ceil(F.sum(when(is_loose, block_fraction).otherwise(0))).alias("loose_blocks"),
        ceil(F.sum(when(is_loose, 0).otherwise(block_fraction))).alias("core_blocks"),
    )
    block = when(is_loose, _hash_block(n_loose)).otherwise(
        n_loose + _hash_block(n_core)
    )
    paired_blocks = _index_range(when(is_loose, n_loose + n_core).otherwise(n_loose))
    paired_block = col("partner")
    return (
        members.join(materialize(block_counts.filter(n_loose > 0)), "group")
        .withColumn("partner", explode(paired_blocks))
        .withColumn(
            "tile",
            least(block, paired_block) * (n_loose + n_core)
            + greatest(block, paired_block),
        )
        .withColumn("side", when(block == paired_block, col("node")).otherwise(block))
    )


def _hash_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("node", "group"), n_blocks)


def _index_range(count: Column) -> Column:
    return sequence(lit(0), count - 1)


def _search_tiles(
    tiled_members: DataFrame, search: TileSearch, priority: Column | None = None
) -> DataFrame:
    keys = ["group", "tile"]

    def search_partition(batches: tasks.Batches) -> Iterator[tasks.Columns]:
        for batch in tasks.rebatch_by_group(batches, keys):
            forest = UnionFind(batch["side"].to_numpy())
            nodes = batch["node"].to_numpy()
            search(batch, tasks.group_offsets(batch, keys), forest)
            non_roots = np.flatnonzero(nodes != nodes[forest.roots])
            yield [
                batch["group"].take(non_roots),
                nodes[non_roots],
                nodes[forest.roots[non_roots]],
            ]

    repartitioned = tiled_members.repartition(
        get_shuffle_partitions(tiled_members.sparkSession), *keys
    )
    sort_columns = (
        [*keys, "node"] if priority is None else [*keys, priority.desc(), "node"]
    )
    schema = "group long, node long, root long"
    return tasks.map_partitions(
        repartitioned.sortWithinPartitions(*sort_columns), search_partition, schema
    )


def _resolve_components(batches: tasks.Batches) -> Iterator[tasks.Columns]:
    if all_batches := list(batches):
        endpoints = np.stack(
            [column.to_numpy() for column in pa.concat_batches(all_batches).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        forest = UnionFind(nodes)
        forest.unite(*node_indices.reshape(endpoints.shape))
        yield [nodes, nodes[forest.roots]]
