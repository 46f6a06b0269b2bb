"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Fingerprints are computed in one scan without shuffling text, then deduplicated by keeping the
minimum id. A single index over the distinct fingerprints would examine about 1/30 of all pairs, so
it is sharded on byte pairs, using enough combinations that every near-duplicate pair shares a
shard. Oversized shards are split on another byte, and ``linking`` tiles any that remain too large.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    explode,
    lit,
    when,
    xxhash64,
)

from rosterloom.llm import simhash, tasks
from rosterloom.llm.linking import link_groups, smallest_reachable
from rosterloom.operators.skew import lookup
from rosterloom.workspace import (
    materialize_with_cleanup,
    materialize,
    materialize_with_metrics,
)

SHARD_ROWS = 4_096


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for linking documents whose fingerprints differ in at most ``max_distance`` bits."""

    max_distance: int = 4
    shingle_words: int = 4

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance <= simhash.FINGERPRINT_BYTES - 3:
            raise ValueError(
                "near fingerprints must be sure to share at least three bytes"
            )

    @property
    def min_matches(self) -> int:
        """The minimum number of matching bytes between fingerprints within ``max_distance``."""
        return simhash.FINGERPRINT_BYTES - self.max_distance


def fingerprints(
    docs: DataFrame, shingle_words: int = SimHashConfig.shingle_words
) -> DataFrame:
    """Return each row's ``doc_id`` and the 64-bit ``fingerprint`` of its full text."""

    def fingerprint_batch(batch: pa.RecordBatch) -> tasks.Columns:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        return [
            batch["doc_id"],
            [simhash.fingerprint(text, shingle_words) for text in texts],
        ]

    return tasks.map_texts(
        tasks.select_id_and_text(docs),
        fingerprint_batch,
        "doc_id long, fingerprint long",
    )


def simhash_groups(
    docs: DataFrame,
    nearness: SimHashConfig = SimHashConfig(),
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return the ``fingerprint``, ``component_id`` and ``kept`` flag for each ``doc_id``.

    Each connected component is identified by its minimum id, and that document is kept. The search
    is exact; ``shard_rows`` only affects the plan. Null texts and texts with no words have
    fingerprint zero and are linked as usual. Long texts are not truncated. Rows with the same id
    are deduplicated by keeping the minimum fingerprint. Rows with a null id are dropped, other
    columns are ignored, and empty input returns no rows.
    """
    return materialize_with_cleanup(
        docs.sparkSession, partial(_build_groups, docs, nearness, shard_rows)
    )


def _build_groups(
    docs: DataFrame, nearness: SimHashConfig, shard_rows: int
) -> DataFrame:
    row_fingerprints = fingerprints(docs, nearness.shingle_words).dropna(
        subset="doc_id"
    )
    doc_fingerprints = materialize(
        row_fingerprints.groupBy("doc_id").agg(
            F.min("fingerprint").alias("fingerprint")
        )
    )
    nodes = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )

    connect_fn = partial(simhash.connect_near, nearness.max_distance)
    edges = link_groups(
        _assign_shards(nodes, nearness, shard_rows), lit(1 / shard_rows), connect_fn
    )
    components = nodes.join(
        smallest_reachable(edges, task_links=0), "node", "left"
    ).select("fingerprint", coalesce("component", "node").alias("component_id"))
    is_representative = (col("doc_id") == col("component_id")).alias("kept")
    doc_components = lookup(doc_fingerprints, components, ["fingerprint"])
    return doc_components.select(
        "doc_id", "fingerprint", "component_id", is_representative
    )


def _assign_shards(
    nodes: DataFrame, nearness: SimHashConfig, shard_rows: int
) -> DataFrame:
    """Replicate each fingerprint to its shards, keyed by ``group``, a hash of its masked bytes."""
    # Pigeonhole principle: with min_matches - 1 bands of byte positions, some band has two matches.
    n_bands = nearness.min_matches - 1
    pair_masks = [
        _byte_mask(*pair)
        for band in range(n_bands)
        for pair in combinations(range(band, simhash.FINGERPRINT_BYTES, n_bands), 2)
    ]
    shard_key = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    entries = nodes.withColumn("mask", explode(lit(pair_masks))).withColumn(
        "group", shard_key
    )

    # Near duplicates in a shard match on at least one more byte, so they still share a sub-shard.
    extended_masks = array(
        *(
            col("mask").bitwiseOR(_byte_mask(pos))
            for pos in range(simhash.FINGERPRINT_BYTES)
        )
    )
    subshard_masks = array_remove(extended_masks, col("mask"))
    for _ in range(2, n_bands):
        oversized_counts = (
            entries.groupBy("group").count().filter(col("count") > shard_rows)
        )
        oversized_shards, metrics = materialize_with_metrics(
            oversized_counts, shards=count("*")
        )
        if not metrics["shards"]:
            break
        masks = when(col("count").isNull(), array("mask")).otherwise(subshard_masks)
        split_entries = lookup(entries, oversized_shards, ["group"], "left").withColumn(
            "mask", explode(masks)
        )
        entries = materialize(
            split_entries.drop("count").withColumn("group", shard_key).distinct()
        )
    return entries


def _byte_mask(*positions: int) -> int:
    mask_bytes = bytes(
        255 * (pos in positions) for pos in range(simhash.FINGERPRINT_BYTES)
    )
    return int.from_bytes(mask_bytes, "little", signed=True)
