"""Packing documents into fixed-capacity training sequences, splitting only oversized documents.

Pieces are hash-partitioned into buckets of bounded size, and each bucket is packed by one task:
first with best-fit decreasing, then with a local search that exchanges pieces between underfilled
sequences. An exchange is accepted only if it increases the sum of squared sequence lengths. This
concentrates free space in fewer sequences until some become empty. Packing only uses lengths, so
token ids are shuffled at most once, when the sequences are assembled.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_set,
    desc,
    lit,
    pmod,
    shiftleft,
    struct,
    unhex,
    xxhash64,
)

from rosterloom.llm import tasks, tokens
from rosterloom.llm.arrays import Ragged, concat_ranges, run_offsets
from rosterloom.workspace import materialize

# Each bucket rounds up to a whole sequence, which at this size wastes about one in 10,000.
BATCH_PIECES = 32_768


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int,
    cache_bytes: int = tokens.CACHE_BYTES,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length``, ``ids``, and a ``text_hash`` that distinguishes different texts with the same id. A
    null or empty text produces one piece containing only ``end_id``. Rows are split independently,
    so duplicate rows produce duplicate pieces, and a null ``doc_id`` is passed through. Other
    columns are ignored.
    """
    tokenizer_broadcast = tokens.broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_batch(batch: pa.RecordBatch) -> tasks.Columns:
        ids = tokens.encoder(tokenizer_broadcast.value, cache_bytes).encode(
            batch["text"], end_id
        )
        piece_counts = -(-ids.lengths // capacity)
        doc_idx = np.repeat(np.arange(len(ids)), piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        start = piece_idx * capacity
        length = np.minimum(ids.lengths[doc_idx] - start, capacity)
        piece_tokens = Ragged.of_lengths(ids.values, length).to_binary()
        text_hash = np.fromiter(map(xxhash.xxh3_64_intdigest, ids), np.uint64).view(
            np.int64
        )
        doc_id = batch["doc_id"].take(doc_idx)
        return [doc_id, piece_idx, start, length, piece_tokens, text_hash[doc_idx]]

    schema = (
        "doc_id long, piece int, start long, length long, ids binary, text_hash long"
    )
    return tasks.map_texts(tasks.select_id_and_text(docs), tokenize_batch, schema)


def pack_pieces(
    pieces: DataFrame, capacity: int, lot_pieces: int = BATCH_PIECES
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    Offsets start at 0 and leave no gaps. All other columns are passed through, so drop the token
    ids first. Identical rows are deduplicated, ties are broken by the columns in order, and the
    result does not depend on the partitioning. A ``length`` that is null or outside 1 to
    ``capacity`` raises an error.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset").distinct())
    num_buckets = max(-(-pieces.count() // lot_pieces), 1)
    # Each bucket is identified by its first sequence id.
    bucket_id = shiftleft(pmod(xxhash64(*pieces.columns), lit(num_buckets)), 32)
    partitioned = (
        pieces.withColumn("sequence_id", bucket_id)
        .repartition(2 * num_buckets, "sequence_id")
        .sortWithinPartitions("sequence_id", desc("length"), *pieces.columns)
    )

    def pack_partition(batches: tasks.Batches) -> Iterator[tasks.Columns]:
        for batch in tasks.rebatch_by_group(batches, ["sequence_id"]):
            for start, end in pairwise(tasks.group_offsets(batch, ["sequence_id"])):
                *passthrough_cols, first_id = batch[start:end].columns
                lengths = (
                    batch["length"][start:end].fill_null(0).to_numpy().astype(np.int64)
                )
                bins = pack(lengths, capacity)
                yield [
                    *passthrough_cols,
                    first_id.to_numpy() + bins,
                    _compute_bin_offsets(bins, lengths),
                ]

    return tasks.map_partitions(
        partitioned, pack_partition, f"{partitioned.schema.toDDL()}, offset long"
    )


def assemble_sequences(pieces: DataFrame, placements: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``.

    The inputs are joined on ``doc_id``, ``text_hash`` and ``piece``, as produced by
    ``tokenize_into_pieces``. Duplicate rows are allowed.
    """
    join_key = struct("doc_id", "text_hash", "piece").alias("key")
    joined = pieces.select(join_key, "ids").join(
        placements.select(join_key, "sequence_id", "offset"), "key"
    )
    parts = array_sort(
        collect_set(struct("offset", "key.doc_id", F.hex("ids").alias("hex")))
    )
    return (
        joined.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            unhex(array_join("parts.hex", "")).alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def pack(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return the bin index of each piece in a bucket, given ``lengths`` in descending order.

    Sorted order can leave the longest pieces stuck together in a local optimum. If more than one
    bin in a thousand might still be saved, the search restarts from a seeded random permutation
    and the better result is returned.
    """
    if lengths.min() < 1 or lengths.max() > capacity:
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    searches = []
    for order in (
        np.arange(len(lengths)),
        np.random.default_rng(0).permutation(len(lengths)),
    ):
        initial_bins = best_fit(lengths[order], capacity)[order.argsort()]
        search = _ExchangeSearch(lengths, initial_bins, capacity)
        search.run()
        searches.append(search)
        if search.surplus <= len(search.fills) // 1_000:
            break
    return min(searches, key=lambda search: search.surplus).bins


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each piece, in order, to the bin where it leaves the least free space."""
    bins, num_bins = [], 0
    open_bins: list[tuple[int, int]] = []
    for length in lengths.tolist():
        best_idx = bisect_left(open_bins, (length, 0))
        if best_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_idx)
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
        bins.append(bin_id)
    return np.array(bins)


class _ExchangeSearch:
    """Local search that improves ``bins`` by swapping 0-2 pieces of one bin for one of another."""

    def __init__(self, lengths: np.ndarray, bins: np.ndarray, capacity: int) -> None:
        self.lengths = lengths
        self.bins = bins
        self.capacity = capacity
        self.fills = np.bincount(bins, lengths).astype(np.int64)
        self.surplus = len(self.fills) + lengths.sum() // -capacity

    def run(self) -> None:
        """Improve underfilled bins, emptiest first, until convergence or the minimum bin count."""
        improved = True
        while improved:
            improved = False
            movable = np.flatnonzero(self.fills[self.bins] < self.capacity)
            for bin_id in np.argsort(self.fills, kind="stable").tolist():
                while self.surplus and self._exchange(bin_id, movable):
                    improved = True
                    movable = movable[self.fills[self.bins[movable]] < self.capacity]

    def _exchange(self, bin_id: int, movable: np.ndarray) -> bool:
        """Apply the best improving exchange for ``bin_id`` and return whether one was found."""
        fill = self.fills[bin_id]
        if not 0 < fill < self.capacity:
            return False
        in_bin = self.bins[movable] == bin_id
        other_pieces = movable[~in_bin]
        subsets = self._offers(movable[in_bin])
        if not len(other_pieces):
            return False
        totals = np.array(sorted(subsets))
        incoming = self.lengths[other_pieces]
        other_fill = self.fills[self.bins[other_pieces]]

        # The gain is convex in the net length moved, so only the smallest and largest feasible
        # subset totals need to be evaluated.
        min_idx = np.searchsorted(totals, incoming - (self.capacity - fill))
        max_idx = (
            np.searchsorted(totals, incoming + (self.capacity - other_fill), "right")
            - 1
        )
        outgoing = totals[np.stack([np.minimum(min_idx, max_idx), max_idx])]
        fill_delta = incoming - outgoing
        gains = fill_delta * (fill - other_fill + fill_delta) * (min_idx <= max_idx)
        best_idx = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best_idx] <= 0:
            return False

        piece = other_pieces[best_idx[1]]
        other_bin = self.bins[piece]
        self.bins[subsets[outgoing[best_idx]]], self.bins[piece] = other_bin, bin_id
        self.fills[bin_id] += fill_delta[best_idx]
        self.fills[other_bin] -= fill_delta[best_idx]
        self.surplus -= self.fills[other_bin] == 0
        return True

    def _offers(self, pieces: np.ndarray) -> dict[int, list[int]]:
        """Map each total length achievable with zero, one or two pieces to one such subset."""
        by_length = defaultdict(list)
        for piece, length in zip(pieces.tolist(), self.lengths[pieces].tolist()):
            by_length[length].append(piece)
        subsets: dict[int, list[int]] = {0: []}
        for first, second in combinations_with_replacement(by_length, 2):
            if by_length[first][0] != by_length[second][-1]:
                subsets[first + second] = [by_length[first][0], by_length[second][-1]]
        return subsets | {length: indices[:1] for length, indices in by_length.items()}


def _compute_bin_offsets(bins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    order = np.argsort(bins, kind="stable")
    prefix_sums = np.cumsum(lengths[order]) - lengths[order]
    by_bin = Ragged(prefix_sums, run_offsets(bins[order]))
    offsets = np.empty_like(prefix_sums)
    offsets[order] = prefix_sums - prefix_sums[by_bin.starts][by_bin.owners]
    return offsets
