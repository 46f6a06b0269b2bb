"""Build distributed tries by creating one ternary search tree per range shard and merging them.

Paths are sorted and split into shards, so a frequent prefix or duplicated path spans as many shards
as it needs. Each shard dictionary-encodes its turns independently. Only the prefixes of a shard's
first and last path can also occur in other shards. Spark merges the totals of these boundary
nodes; the totals of all other nodes are final once the shard is built.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    spark_partition_id,
    when,
)

from rosterloom.llm import tasks
from rosterloom.llm.arrays import Ragged, run_offsets
from rosterloom.llm.ternary_tree import Node, TernaryTree
from rosterloom.operators.skew import get_shuffle_partitions
from rosterloom.workspace import materialize

# A turn is serialized as a 128-bit digest and the number of code points in its text.
TURN_DTYPE = np.dtype([("digest", "V16"), ("size", ">u4")])

# A 128-bit key for the stem, the prefix at which a path begins. Each stem has its own trie.
STEM_KEY = ["stem", "stem_check"]

TOTAL_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]

# ``boundary`` and ``parent_boundary`` are prefix digests, and are null for shard-local nodes.
_SHARD_NODES_SCHEMA = (
    "shard long, boundary binary, parent_boundary binary, conv_id long, depth long,"
    " parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long,"
    " n_tokens long, members array<long>"
)


def build_trie_nodes(paths_df: DataFrame, shard_turns: int) -> DataFrame:
    """Build each stem's trie as one row per node and shard. ``is_first`` marks one row per node.

    ``paths_df`` is read twice and has a ``conv_id``, a stem key, the stem's depth as ``start``, and
    packed turns as ``path``. ``further_leaves`` and ``further_saved``, the totals past a path's end,
    count for all its nodes. A path with ``is_last`` set is listed in its terminal node's ``members``.
    """
    sort_keys = [*STEM_KEY, "path", "conv_id"]
    partitioned_df = paths_df.repartitionByRange(
        get_shuffle_partitions(paths_df.sparkSession), *sort_keys
    )
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).withColumn(
        "range", spark_partition_id()
    )
    build_nodes = partial(_build_partition_nodes, shard_turns)
    nodes_df = materialize(
        tasks.map_partitions(sorted_df, build_nodes, _SHARD_NODES_SCHEMA)
    )

    local_df = nodes_df.filter(col("boundary").isNull()).withColumn(
        "is_first", lit(True)
    )
    partials_df = nodes_df.dropna(subset="boundary")
    node_keys = ["shard", "boundary"]
    members_df = partials_df.select(*node_keys, "members")
    boundary_df = materialize(
        _merge_boundary_nodes(partials_df.drop("members")).join(members_df, node_keys)
    )
    # Including the shard in the join key avoids skew when one node has many children.
    join_keys = ["shard", "parent_boundary"]
    nodes_df = local_df.unionByName(boundary_df).drop("boundary")
    parents_df = boundary_df.select("shard", "boundary", "conv_id").toDF(
        *join_keys, "parent_conv_id"
    )
    children_df = nodes_df.drop("parent_conv_id").join(parents_df, join_keys)
    return (
        nodes_df.filter(col("parent_boundary").isNull())
        .unionByName(children_df)
        .drop(*join_keys)
    )


def _build_partition_nodes(
    shard_turns: int, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    """Shard a sorted partition and yield its nodes. Shard ids follow the global sort order."""

    def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        costs = pc.binary_length(batch["path"]).to_numpy() // TURN_DTYPE.itemsize + 1
        stems = (batch[name].to_numpy() for name in STEM_KEY)
        offsets = run_offsets((np.cumsum(costs) - costs) // shard_turns, *stems)
        return (batch[start:end] for start, end in pairwise(offsets.tolist()))

    for index, shard in enumerate(
        shard for batch in batches for shard in split_batch(batch)
    ):
        rows = _build_shard_nodes(shard, (shard["range"][0].as_py() << 32) + index)
        yield tasks.as_columns(list(rows))


def _build_shard_nodes(shard: pa.RecordBatch, shard_id: int) -> Iterator[tuple]:
    encoded = shard["path"].dictionary_encode()
    paths = encoded.dictionary.to_pylist()
    offsets = run_offsets(encoded.indices.to_numpy())
    # Turn ids preserve the byte order of turns, so id sequences sort the same way as the paths.
    packed_turns = np.frombuffer(b"".join(paths), f"S{TURN_DTYPE.itemsize}")
    dictionary, turn_ids = np.unique(packed_turns, return_inverse=True)
    lengths = np.array([len(path) // TURN_DTYPE.itemsize for path in paths])
    sizes = dictionary.view(TURN_DTYPE)["size"].tolist()
    tree = TernaryTree([ids.tolist() for ids in Ragged.of_lengths(turn_ids, lengths)])

    conv_ids, leaf_counts, saved_tokens = (
        Ragged(shard[name].to_numpy(), offsets)
        for name in ("conv_id", "further_leaves", "further_saved")
    )
    is_last_flags = shard["is_last"].take(conv_ids.starts).to_pylist()
    members = {}
    subtree_totals = zip(leaf_counts.sums().tolist(), saved_tokens.sums().tolist())
    for end_node, ids, is_last, totals in zip(
        tree.ends, conv_ids, is_last_flags, subtree_totals
    ):
        end_node.add_members(int(ids[0]), len(ids))
        end_node.n_leaves, end_node.saved = totals
        members[end_node] = ids.tolist() if is_last else []

    stem = str([shard[name][0].as_py() for name in STEM_KEY])
    start = shard["start"][0].as_py()
    boundary_digests = _compute_prefix_digests(stem, tree.ends[0], paths[0])
    boundary_digests |= _compute_prefix_digests(stem, tree.ends[-1], paths[-1])
    for node in tree.accumulate(sizes):
        yield (
            *(shard_id, boundary_digests.get(node), boundary_digests.get(node.parent)),
            *(
                node.first_member,
                start + node.depth,
                node.parent and node.parent.first_member,
            ),
            *(node.n_members, node.n_children, node.n_leaves, node.saved),
            *(sizes[node.turn] if node.parent else 0, members.get(node, ())),
        )


def _compute_prefix_digests(
    stem: str, end_node: Node, path: bytes
) -> dict[Node, bytes]:
    """Return a digest for each node on a path that identifies it consistently across shards."""
    digests = {}
    hasher = xxhash.xxh3_128(stem.encode())
    for node in end_node.lineage():
        digests[node] = hasher.digest()
        hasher.update(
            path[
                node.depth
                * TURN_DTYPE.itemsize : (node.depth + 1)
                * TURN_DTYPE.itemsize
            ]
        )
    return digests


def _merge_boundary_nodes(nodes_df: DataFrame) -> DataFrame:
    """Sum each boundary node's totals across shards, correcting for the overlap between shards.

    A shard shares a single path of nodes with earlier shards. On that path, the shard's first
    member also counts towards savings, and the child links are already counted. If the path ended
    in a leaf so far, that leaf is subtracted: it now has children or is counted again here.
    """
    node_window = Window.partitionBy("boundary")
    preceding_window = node_window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    children_so_far = col("children_so_far")
    bottom_up_window = Window.partitionBy("shard", "is_first").orderBy(desc("depth"))
    corrections = {
        "n_children": -(count("*").over(bottom_up_window) > 1).cast("long"),
        "n_leaves": -count_if(children_so_far == 0).over(bottom_up_window),
        "saved_tokens": F.sum("n_tokens").over(bottom_up_window),
    }
    corrected_columns = {
        name: col(name) + when(col("is_first"), 0).otherwise(correction)
        for name, correction in corrections.items()
    }
    return (
        nodes_df.withColumn(
            "children_so_far", F.sum("n_children").over(preceding_window)
        )
        .withColumn("is_first", children_so_far.isNull())
        .withColumns(corrected_columns)
        .withColumns({name: F.sum(name).over(node_window) for name in TOTAL_COLUMNS})
        .withColumn("conv_id", F.min("conv_id").over(node_window))
        .drop("children_so_far")
    )
