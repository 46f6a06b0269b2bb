"""Shingle sets, their 16-bit MinHash signatures, and a multi-index Hamming join of signatures.

Each signature is split into chunks. By the pigeonhole principle, two signatures whose Hamming
distance is less than twice the chunk count have a chunk with at most one mismatch (Norouzi et al.,
"Fast search in Hamming space with multi-index hashing", CVPR 2012). One half of that chunk then
matches exactly. Spark shuffles on the half chunks, and each task enumerates the possible mismatch
positions in the other half.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import conv, lit, sequence, shiftleft, substring

from rosterloom.llm.arrays import Ragged, mix64, concat_ranges
from rosterloom.llm.linking import UnionFind
from rosterloom.llm.words import tokenize_on_whitespace, hash_ngrams

# The type of a truncated MinHash value, and the number of values per half chunk. With 48 bits per
# half chunk, collisions are rare even among billions of unrelated sets.
VALUE_TYPE = np.dtype("<u2")
_HALF_CHUNK_VALUES = 3
_HALF_CHUNK_BYTES = _HALF_CHUNK_VALUES * VALUE_TYPE.itemsize

_MAX_CHUNKS = 128


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of ``width`` words.

    A shorter text produces a single shingle, and a text with no words produces none.
    """
    words = tokenize_on_whitespace(texts)
    padding = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], padding), 0)
    ngrams = hash_ngrams(Ragged.of_lengths(padded, words.lengths + padding), width)
    for shingles in ngrams:
        shingles.sort()
    is_first = np.diff(ngrams.values, prepend=0) != 0
    is_first[ngrams.starts[ngrams.lengths > 0]] = True
    return Ragged.of_lengths(
        ngrams.values[is_first], Ragged(is_first, ngrams.offsets).sums(np.int64)
    )


@dataclass(frozen=True)
class HammingIndex:
    """A signature layout that guarantees finding every pair within ``max_distance``."""

    chunks: int

    @classmethod
    def for_similarity(cls, percent: int, max_miss_rate: float) -> HammingIndex:
        """Return the smallest layout that meets ``max_miss_rate`` at ``percent`` similarity."""
        p_mismatch = 1 - percent / 100
        for index in map(cls, range(1, _MAX_CHUNKS + 1)):
            miss_rate = sum(
                math.comb(index.length, n)
                * p_mismatch**n
                * (1 - p_mismatch) ** (index.length - n)
                for n in range(index.max_distance + 1, index.length + 1)
            )
            if miss_rate <= max_miss_rate:
                return index
        raise ValueError(f"a similarity of {percent}% is too low for the Hamming join")

    @property
    def length(self) -> int:
        """The number of values in a signature."""
        return 2 * _HALF_CHUNK_VALUES * self.chunks

    @property
    def max_distance(self) -> int:
        """The largest Hamming distance that guarantees a chunk with at most one mismatch."""
        return 2 * self.chunks - 1

    def signatures(self, sets: Ragged) -> pa.BinaryArray:
        """Compute MinHash signatures: a 16-bit hash of the minimum shingle per fixed permutation."""
        multipliers = mix64(np.arange(1, self.length + 1)).astype(np.uint32) | 1
        shingles = mix64(sets.values).astype(np.uint32) | 1
        non_empty = sets.lengths > 0
        min_hashes = np.zeros((len(sets), self.length), np.int64)
        starts = sets.starts[non_empty]
        for position, multiplier in enumerate(multipliers):
            min_hashes[non_empty, position] = np.minimum.reduceat(
                shingles * multiplier, starts
            )
        lengths = np.full(len(sets), self.length)
        return Ragged.of_lengths(
            mix64(min_hashes).astype(VALUE_TYPE).ravel(), lengths
        ).to_binary()

    def halves(self) -> Column:
        """Return an array of the half-chunk indices."""
        return sequence(lit(0), lit(2 * self.chunks - 1))

    def half_key(self, signature: Column, half_index: Column) -> Column:
        """Pack a half chunk's index and content into a single integer key."""
        content = conv(
            F.hex(
                substring(
                    signature, half_index * _HALF_CHUNK_BYTES + 1, _HALF_CHUNK_BYTES
                )
            ),
            16,
            10,
        )
        return shiftleft(half_index.cast("long"), 8 * _HALF_CHUNK_BYTES) + content.cast(
            "long"
        )

    def connect_near(
        self, batch: pa.RecordBatch, offsets: np.ndarray, forest: UnionFind
    ) -> None:
        """Connect signatures within ``max_distance``, in tiles whose ``group`` is a ``half_key``."""
        sizes = np.diff(offsets)
        multi_row_tiles = np.flatnonzero(sizes > 1)
        rows = concat_ranges(offsets[multi_row_tiles], sizes[multi_row_tiles])
        tiles = np.repeat(multi_row_tiles, sizes[multi_row_tiles])
        buffer = (
            batch["signature"]
            .cast(pa.binary(self.length * VALUE_TYPE.itemsize))
            .buffers()[1]
        )
        signatures = np.ndarray((len(batch), self.length), VALUE_TYPE, buffer)

        def is_within_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            mismatches = signatures.take(left, axis=0) != signatures.take(right, axis=0)
            return mismatches.sum(axis=1, dtype=np.uint16) <= self.max_distance

        other_half = (batch["group"].to_numpy()[rows] >> 8 * _HALF_CHUNK_BYTES) ^ 1
        values = signatures.reshape(len(batch), -1, _HALF_CHUNK_VALUES)[
            rows, other_half
        ]
        for mismatch_position in range(_HALF_CHUNK_VALUES):
            buckets = tiles
            for position in set(range(_HALF_CHUNK_VALUES)) - {mismatch_position}:
                buckets = buckets << 8 * VALUE_TYPE.itemsize | values[:, position]
            order = np.argsort(buckets, kind="stable")
            forest.connect(rows[order], buckets[order], is_within_distance)


def connect_similar(
    percent: int, batch: pa.RecordBatch, offsets: np.ndarray, forest: UnionFind
) -> None:
    """Connect rows in each tile whose full ``shingles`` reach ``percent`` Jaccard similarity."""
    for start, end in pairwise(offsets.tolist()):
        sets = Ragged.of_lists(batch["shingles"][start:end])
        bitmaps, sizes = _build_shared_shingle_bitmaps(sets), sets.lengths

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            left, right = left - start, right - start
            intersection_sizes = np.bitwise_count(bitmaps[left] & bitmaps[right]).sum(
                axis=1, dtype=np.int64
            )
            return 100 * intersection_sizes >= percent * (
                sizes[left] + sizes[right] - intersection_sizes
            )

        forest.connect(np.arange(start, end), np.zeros(end - start), is_similar)


def _build_shared_shingle_bitmaps(sets: Ragged) -> np.ndarray:
    """Build one bitmap per set, with a bit for each shingle that occurs in more than one set."""
    _, shingle_ids, doc_freqs = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    bit_positions = np.cumsum(doc_freqs > 1)
    is_shared = doc_freqs[shingle_ids] > 1
    bits = bit_positions[shingle_ids[is_shared]].astype(np.uint64)
    bitmaps = np.zeros((len(sets), bit_positions[-1] // 64 + 1), np.uint64)
    np.bitwise_or.at(bitmaps, (sets.owners[is_shared], bits >> 6), 1 << (bits & 63))
    return bitmaps
