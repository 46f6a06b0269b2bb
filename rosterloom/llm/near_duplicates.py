"""Near-duplicate document detection by Jaccard similarity of word shingle sets.

1. A single scan computes a shingle set fingerprint and a MinHash signature for each document.
   Documents with identical sets are deduplicated to one representative for the remaining steps.
2. The Hamming join in ``minhash`` clusters the sets into candidate components. Any two signatures
   within its distance threshold are guaranteed to be in the same component.
3. Only documents with a candidate match are read again and verified on their full shingle sets.
   An oversized component, such as a long chain of revisions, is verified bucket by bucket.

Both joins use ``linking``, which splits large groups and never enumerates their pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from rosterloom.llm import tasks
from rosterloom.llm.arrays import Ragged
from rosterloom.llm.linking import link_groups, smallest_reachable
from rosterloom.llm.minhash import HammingIndex, connect_similar, shingle_sets
from rosterloom.operators.skew import hint_hash_join
from rosterloom.workspace import (
    materialize_with_cleanup,
    materialize,
    materialize_with_metrics,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings. Documents are linked if their Jaccard similarity is at least ``percent``.

    ``max_miss`` bounds the false negative probability of the signature comparison for a pair
    exactly at the threshold. That probability drops sharply for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    max_miss: float = 1e-3


@dataclass(frozen=True)
class TaskSizes:
    """Limits on how much of a group one task processes. They affect the plan, never the result."""

    block_signatures: int = 4_096
    block_sets: int = 512
    block_shingles: int = 500_000
    links: int = 1_000_000


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and a ``kept`` flag for each ``doc_id``.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Texts
    that are null or have no words match nothing. Rows are deduplicated by id, keeping the one with
    the most shingles. Rows with a null id are dropped, and other columns are ignored. Long texts
    are not truncated, and empty input produces empty output.
    """
    return materialize_with_cleanup(
        docs.sparkSession,
        lambda: _build_groups(tasks.select_id_and_text(docs), similarity, sizes),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop rows whose ``doc_id`` is not marked as ``kept``, preserving all columns."""
    duplicate_ids = (
        near_duplicate_groups(docs, similarity).filter(~col("kept")).select("doc_id")
    )
    duplicate_ids = hint_hash_join(duplicate_ids, duplicate_ids.count())
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _build_groups(
    docs: DataFrame, similarity: SimilarityConfig, sizes: TaskSizes
) -> DataFrame:
    index = HammingIndex.for_similarity(similarity.percent, similarity.max_miss)
    sketches = materialize(
        _compute_sketches(docs.dropna(subset="doc_id"), similarity, index)
    )
    unique_sketches = materialize(
        sketches.filter(col("n_shingles") > 0)
        .groupBy("fingerprint", "signature")
        .agg(F.min("doc_id").alias("node"))
    )

    collisions = materialize(_find_half_chunk_collisions(unique_sketches, index))
    candidate_edges = link_groups(
        collisions, lit(1 / sizes.block_signatures), index.connect_near
    )
    groups_by_node = _assign_verification_groups(
        materialize(candidate_edges), sizes
    ).groupBy("node")

    nodes = unique_sketches.drop("signature")
    candidates = materialize(
        nodes.join(groups_by_node.agg(collect_set("group").alias("group")), "node")
    )
    sets = materialize(_compute_shingle_sets(docs, candidates, similarity))
    sets = sets.withColumn("group", explode("group"))
    row_weight = greatest(
        lit(1 / sizes.block_sets), col("n_shingles") / sizes.block_shingles
    )
    edges = link_groups(
        sets, least(row_weight, lit(1)), partial(connect_similar, similarity.percent)
    )
    components = materialize(
        nodes.join(smallest_reachable(edges, sizes.links), "node", "left")
    )

    component_id = coalesce("component", "node", "doc_id")
    return sketches.join(components, "fingerprint", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def _compute_sketches(
    docs: DataFrame, similarity: SimilarityConfig, index: HammingIndex
) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> tasks.Columns:
        sets = shingle_sets(batch["text"], similarity.shingle_words)
        return [
            batch["doc_id"],
            sets.lengths,
            _compute_fingerprints(sets),
            index.signatures(sets),
        ]

    schema = "doc_id long, n_shingles long, fingerprint binary, signature binary"
    largest_sketch = F.max(struct("n_shingles", "fingerprint", "signature")).alias(
        "sketch"
    )
    sketches_by_id = (
        tasks.map_texts(docs, sketch_batch, schema)
        .groupBy("doc_id")
        .agg(largest_sketch)
    )
    return sketches_by_id.select("doc_id", "sketch.*")


def _find_half_chunk_collisions(
    unique_sketches: DataFrame, index: HammingIndex
) -> DataFrame:
    """Return a row for each signature and each half-chunk key it shares with another signature.

    Signatures are joined back last, so non-colliding half chunks are shuffled as keys only.
    """
    exploded = unique_sketches.withColumn("half", explode(index.halves()))
    bucket_key = index.half_key(col("signature"), col("half"))
    node_keys = exploded.select("node", bucket_key.alias("group"))
    shared_keys = materialize(
        node_keys.groupBy("group").count().filter(col("count") > 1)
    )
    return node_keys.join(shared_keys, "group", "left_semi").join(
        unique_sketches.drop("fingerprint"), "node"
    )


def _assign_verification_groups(
    candidate_edges: DataFrame, sizes: TaskSizes
) -> DataFrame:
    """Return ``node`` and ``group`` pairs such that similar signatures share a verification group.

    A candidate component that fits in one block is a single group. In an oversized component,
    connected dense buckets are merged into cores, with one group per core. Each remaining bucket is
    also a group unless a core contains it. A shingle set is therefore replicated at most once per
    half chunk, regardless of chain length.
    """
    components = materialize(smallest_reachable(candidate_edges, sizes.links))
    oversized_counts = (
        components.groupBy("component").count().filter(col("count") > sizes.block_sets)
    )
    oversized, metrics = materialize_with_metrics(
        oversized_counts, neighbourhoods=count("*")
    )
    small_groups = components.join(oversized, "component", "left_anti")
    small_groups = small_groups.select("node", col("component").alias("group"))
    if not metrics["neighbourhoods"]:
        return small_groups

    edges = materialize(
        candidate_edges.join(
            components.join(oversized, "component"), "node", "left_semi"
        )
    )
    dense_buckets = materialize(
        edges.groupBy("group").count().filter(col("count") > sizes.block_sets // 4)
    )
    cores = materialize(
        smallest_reachable(edges.join(dense_buckets, "group", "left_semi"), sizes.links)
    )
    sparse_edges = edges.join(dense_buckets, "group", "left_anti")
    endpoints = sparse_edges.select(
        xxhash64("group", "root"), explode(array("node", "root"))
    )
    buckets = endpoints.toDF("group", "node").join(cores, "node", "left")
    # Identify each bucket by a hash of its members so that identical buckets are verified once.
    core_id = coalesce("component", "node")
    bucket_id = bit_xor(xxhash64("node")).alias("name")
    bucket_stats = buckets.groupBy("group").agg(
        (F.min(core_id) < F.max(core_id)).alias("is_loose"), bucket_id
    )
    bucket_groups = buckets.join(
        materialize(bucket_stats.filter("is_loose")), "group"
    ).select("node", "name")
    return small_groups.union(cores.select("node", "component")).union(bucket_groups)


def _compute_shingle_sets(
    docs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> tasks.Columns:
        sets = shingle_sets(batch["text"], similarity.shingle_words)
        matches_sketch = list(
            map(
                bytes.__eq__,
                _compute_fingerprints(sets),
                batch["fingerprint"].to_pylist(),
            )
        )
        return [
            batch["group"],
            batch["node"],
            sets.lengths,
            sets.to_lists(),
            matches_sketch,
        ]

    hinted_candidates = hint_hash_join(candidates, candidates.count())
    texts = docs.withColumnRenamed("doc_id", "node").join(hinted_candidates, "node")
    schema = "group array<long>, node long, n_shingles long, shingles array<long>, sketched boolean"
    return (
        tasks.map_texts(texts, shingle_batch, schema)
        .filter("sketched")
        .drop("sketched")
    )


def _compute_fingerprints(sets: Ragged) -> list[bytes]:
    return [xxhash.xxh3_128_digest(shingles) for shingles in sets]
