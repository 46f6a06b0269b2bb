"""Build a prefix trie over conversation turns and compute the savings from prefix sharing.

Each turn is reduced to a digest and a length before any shuffle. Each conversation is encoded as
a path of these steps, and ``trie_shards`` builds the trie from the paths.

To bound row size, long conversations are split at fixed depths into multiple paths, each belonging
to the subtrie rooted at its preceding prefix (its stem). Subtrie totals are computed first, then
propagated to the ends of the parent paths.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    length,
    lit,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from rosterloom.llm import tasks
from rosterloom.llm.trie_shards import STEM_KEY, TOTAL_COLUMNS, build_trie_nodes
from rosterloom.operators.ranking import with_row_number
from rosterloom.operators.rows import union_all
from rosterloom.operators.skew import hint_hash_join
from rosterloom.workspace import (
    materialize_with_cleanup,
    materialize,
    materialize_with_metrics,
)

# A node is keyed by its minimum conversation id and its depth.
NODE_KEY = ["conv_id", "depth"]

_PATH_KEY = ["conv_id", "start"]
_SUBTREE_TOTAL_COLUMNS = ["further_leaves", "further_saved"]


@dataclass(frozen=True)
class TrieSizes:
    """Turn limits per shard (approximate) and per row. They affect the plan, not the result."""

    shard_turns: int = 100_000
    path_turns: int = 4_096


@dataclass(frozen=True)
class PrefixTrie:
    """A prefix trie stored as two DataFrames that identify nodes by ``conv_id`` and ``depth``.

    Attributes:
        nodes: One row per node, with ``parent_conv_id``, ``n_convs`` (member conversations),
            ``n_children`` and ``n_tokens`` (code points in the turn identified by the node key).
            Subtree totals include the node itself: ``n_leaves`` counts leaf nodes, and
            ``saved_tokens`` counts tokens saved by storing each turn once per node, not per member.
        ends: The conversations ending at each node, as sorted ``members`` arrays. A node that
            spans shards has multiple rows with non-overlapping id ranges.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    sizes: TrieSizes = TrieSizes(),
) -> PrefixTrie:
    """Build a trie with one node per distinct prefix of turns, rooted at the empty prefix.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``. ``conversations`` may supply
    additional ``conv_id`` values; those without turns end at the root. Null roles and texts are
    treated as empty strings, and texts and conversations are never truncated. Null turn numbers
    sort first, with ties broken by role and then text digest. Duplicate rows count as repeated
    turns. Rows with a null id are dropped and other columns are ignored. Empty input produces no
    nodes, not even a root.
    """
    nodes = materialize_with_cleanup(
        turns.sparkSession, lambda: _build_nodes(_steps(turns, conversations), sizes)
    )
    return PrefixTrie(
        nodes=nodes.filter("is_first").select(
            *NODE_KEY, "parent_conv_id", *TOTAL_COLUMNS, "n_tokens"
        ),
        ends=nodes.filter(size("members") > 0).select(*NODE_KEY, "members"),
    )


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a hash of the sorted, comma-joined ids ending there.

    SHA-256 is sequential, so each node's arrays are streamed through a single task in order.
    """

    def compute_digests(batches: tasks.Batches) -> Iterator[tuple[int, int, str]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for node_key, node_rows in groupby(rows, itemgetter(0, 1)):
            digest = hashlib.sha256(next(node_rows)[2].encode())
            for *_, joined_ids in node_rows:
                digest.update(f",{joined_ids}".encode())
            yield *node_key, digest.hexdigest()

    def hash_partition(batches: tasks.Batches) -> Iterator[tasks.Columns]:
        return map(
            tasks.as_columns,
            tasks.batch_by_size(compute_digests(batches), lambda _: 256),
        )

    sorted_ends = trie.ends.repartition(*NODE_KEY).sortWithinPartitions(
        *NODE_KEY, col("members")[0]
    )
    member_ids = sorted_ends.select(
        *NODE_KEY, array_join(col("members").cast("array<string>"), ",")
    )
    schema = "conv_id long, depth long, ends_sha256 string"
    digests = tasks.map_partitions(member_ids, hash_partition, schema)
    return trie.nodes.join(digests, NODE_KEY, "left").fillna(
        hashlib.sha256().hexdigest(), "ends_sha256"
    )


def _steps(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Encode each turn as a sortable ``step``, adding a null step per ``conversations`` row."""
    conv_id = col("conv_id").cast("long")
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    digest = sha2(concat_ws(":", octet_length(role), role, text), 256)
    packed = concat(substring(digest, 1, 32), lpad(F.hex(length(text)), 8, "0"))
    step = struct("turn", role.alias("role"), unhex(packed).alias("packed"))
    steps = turns.select(conv_id, step.alias("step"))
    if conversations is not None:
        steps = union_all([steps, conversations.select(conv_id)])
    return materialize(steps.dropna(subset="conv_id"))


def _build_nodes(steps: DataFrame, sizes: TrieSizes) -> DataFrame:
    turn_counts = steps.groupBy("conv_id").agg(count("step").alias("turns"))
    oversized = turn_counts.filter(col("turns") >= sizes.path_turns).select("conv_id")
    long_ids, metrics = materialize_with_metrics(oversized, conversations=count("*"))
    hinted_long_ids = hint_hash_join(long_ids, metrics["conversations"])

    zero = lit(0).cast("long")
    short_paths = _build_paths(
        steps.join(hinted_long_ids, "conv_id", "left_anti").withColumn("start", zero),
        sizes,
    )
    short_paths = materialize(short_paths).withColumns(
        dict.fromkeys([*STEM_KEY, *_SUBTREE_TOTAL_COLUMNS], zero)
    )
    if not metrics["conversations"]:
        return build_trie_nodes(short_paths, sizes.shard_turns)

    # Append a null sentinel step so that each conversation's final path is never full.
    terminated_steps = union_all(
        [
            steps.join(hinted_long_ids, "conv_id", "left_semi").dropna(subset="step"),
            long_ids,
        ]
    )
    long_paths = materialize(_split_long_paths(terminated_steps, sizes))
    continuation_paths = long_paths.filter(col("start") > 0).withColumns(
        dict.fromkeys(_SUBTREE_TOTAL_COLUMNS, zero)
    )
    subtrie_nodes = build_trie_nodes(continuation_paths, sizes.shard_turns)
    is_subtrie_root = col("parent_conv_id").isNull() & (col("depth") > 0)
    subtrie_roots = materialize(
        subtrie_nodes.filter(is_subtrie_root & col("is_first")).select(
            *NODE_KEY, *TOTAL_COLUMNS
        )
    )

    paths = short_paths.unionByName(
        materialize(_with_subtree_totals(long_paths, subtrie_roots, sizes))
    )
    return (
        build_trie_nodes(paths, sizes.shard_turns)
        .join(
            subtrie_roots.select(*NODE_KEY, col("n_children").alias("deeper_children")),
            NODE_KEY,
            "left",
        )
        .withColumn("n_children", coalesce("deeper_children", "n_children"))
        .withColumn("is_first", col("is_first") & ~is_subtrie_root)
    )


def _build_paths(steps: DataFrame, sizes: TrieSizes) -> DataFrame:
    sorted_steps = transform(
        sort_array(collect_list("step")), lambda step: F.hex(step.packed)
    )
    return steps.groupBy(*_PATH_KEY).agg(
        unhex(array_join(sorted_steps, "")).alias("path"),
        (count("step") < sizes.path_turns).alias("is_last"),
    )


def _split_long_paths(steps: DataFrame, sizes: TrieSizes) -> DataFrame:
    """Split long conversations into paths, each with a hash of its prefix as the stem key."""
    depth = col("position") - 1
    numbered_steps = with_row_number(steps, ["conv_id"], [asc_nulls_last("step")])
    paths = materialize(
        _build_paths(
            numbered_steps.withColumn("start", depth - depth % sizes.path_turns), sizes
        )
    )
    path_hashes = paths.select(
        *_PATH_KEY,
        *(xxhash64(lit(name), "start", "path").alias(name) for name in STEM_KEY),
    )
    prefix_window = Window.partitionBy("conv_id").orderBy("start")
    prefix_window = prefix_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_hashes = path_hashes.withColumns(
        {name: bit_xor(name).over(prefix_window) for name in STEM_KEY}
    )
    return paths.join(prefix_hashes.fillna(0), _PATH_KEY)


def _with_subtree_totals(
    paths: DataFrame, subtrie_roots: DataFrame, sizes: TrieSizes
) -> DataFrame:
    """Roll up each subtrie's totals through its minimum ``conv_id`` to avoid double counting."""
    subtrie_totals = subtrie_roots.withColumn("start", col("depth") - sizes.path_turns)
    suffix_window = Window.partitionBy("conv_id").orderBy(desc("start"))
    # Subtract one because the subtrie's leaves replace the leaf at the end of the parent path.
    totals = (
        F.sum(delta).over(suffix_window)
        for delta in (col("n_leaves") - 1, "saved_tokens")
    )
    path_totals = (
        paths.select(*_PATH_KEY)
        .join(subtrie_totals, _PATH_KEY, "left")
        .select(*_PATH_KEY, *totals)
    )
    return paths.join(
        path_totals.toDF(*_PATH_KEY, *_SUBTREE_TOTAL_COLUMNS).fillna(0), _PATH_KEY
    )
