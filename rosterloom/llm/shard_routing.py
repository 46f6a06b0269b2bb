"""Route each document to only those shards of a large benchmark whose items it could leak.

An *anchor* is a weighted word n-gram from a benchmark item, chosen so that any text leaking the
item contains anchors with a total weight of at least 1. The first scan finds candidate anchors, a
join on their hashes sums the weights, and a second scan selects the documents that reach the
threshold. The corpus is read twice regardless of the shard count, with no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count

from rosterloom import files
from rosterloom.llm import tasks
from rosterloom.llm.arrays import mix64, run_offsets
from rosterloom.llm.words import tokenize_alphanumeric, hash_ngrams
from rosterloom.operators.skew import hint_hash_join, lookup
from rosterloom.workspace import materialize, materialize_with_metrics, new_scratch_path

# Caps the Bloom filter at 32 MB. As it saturates, more false positives reach the join.
MOST_FILTER_BLOCKS = 1 << 22


def route_documents(
    docs: DataFrame, anchors: DataFrame, ngram_sizes: Sequence[int]
) -> DataFrame:
    """Return ``doc_id`` and ``text`` once per candidate ``shard``, partitioned by shard.

    ``anchors`` must have ``shard``, ``item``, ``weight`` and ``anchor``, the hash of an n-gram
    whose length is in ``ngram_sizes``. Rows with the same id, including null, are routed together.
    """
    docs = tasks.select_id_and_text(docs)
    anchors, metrics = materialize_with_metrics(anchors.distinct(), rows=count("*"))
    candidates = _find_candidate_anchors(
        docs, _build_bloom_filter(anchors, metrics["rows"]), ngram_sizes
    )
    routes, metrics = materialize_with_metrics(
        lookup(candidates, anchors, ["anchor"])
        .groupBy("doc_id", "shard", "item")
        .agg(F.sum("weight").alias("weight"))
        .filter(col("weight") > 1 - 1e-9)
        .select(col("doc_id").alias("routed_id"), "shard")
        .distinct(),
        rows=count("*"),
    )
    join_condition = col("doc_id").eqNullSafe(col("routed_id"))
    routed_docs = docs.join(hint_hash_join(routes, metrics["rows"]), join_condition)
    return materialize_by_shard(routed_docs.drop("routed_id"))


def materialize_by_shard(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` partitioned by ``shard`` to enable partition pruning."""
    path = new_scratch_path(rows.sparkSession, "shards")
    rows.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(files.literal(path))


def _build_bloom_filter(anchors: DataFrame, n_anchors: int) -> np.ndarray:
    n_blocks = min(1 << n_anchors.bit_length(), MOST_FILTER_BLOCKS)

    def compute_masks(batches: tasks.Batches) -> Iterator[tasks.Columns]:
        return (
            _bloom_blocks_and_masks(batch["anchor"].to_numpy(), n_blocks)
            for batch in batches
        )

    masks = tasks.map_partitions(
        anchors.select("anchor"), compute_masks, "block long, bits long"
    )
    merged_masks = masks.groupBy("block").agg(bit_or("bits").alias("bits")).toArrow()
    bloom_filter = np.zeros(n_blocks, np.int64)
    bloom_filter[merged_masks["block"].to_numpy()] = merged_masks["bits"].to_numpy()
    return bloom_filter


def _bloom_blocks_and_masks(
    hashes: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's Bloom filter block index and a mask with up to three bits set."""
    mixed = mix64(hashes)
    first_bit, second_bit, third_bit = (
        1 << (mixed >> shift & 63) for shift in (40, 46, 52)
    )
    return mixed & (size - 1), first_bit | second_bit | third_bit


def _find_candidate_anchors(
    docs: DataFrame, bloom_filter: np.ndarray, ngram_sizes: Sequence[int]
) -> DataFrame:
    """Return each document's distinct n-gram hashes that pass the Bloom filter."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def filter_ngrams(batch: pa.RecordBatch) -> tasks.Columns:
        words = tokenize_alphanumeric(batch["text"])
        matches = []
        for ngrams in (hash_ngrams(words, ngram_size) for ngram_size in ngram_sizes):
            block_idx, masks = _bloom_blocks_and_masks(
                ngrams.values, len(broadcast_filter.value)
            )
            match_idx = np.flatnonzero(
                broadcast_filter.value[block_idx] & masks == masks
            )
            matches.append(
                (
                    ngrams.offsets.searchsorted(match_idx, "right") - 1,
                    ngrams.values[match_idx],
                )
            )
        doc_idx, hashes = map(np.concatenate, zip(*matches))
        order = np.lexsort((hashes, doc_idx))
        distinct_idx = order[run_offsets(doc_idx[order], hashes[order])[:-1]]
        return [batch["doc_id"].take(doc_idx[distinct_idx]), hashes[distinct_idx]]

    candidates = materialize(
        tasks.map_texts(docs, filter_ngrams, "doc_id long, anchor long")
    )
    broadcast_filter.destroy()
    return candidates
