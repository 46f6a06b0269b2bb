"""SimHash fingerprints and near-duplicate search using a byte-position inverted index.

Fingerprints follow Charikar ("Similarity estimation techniques from rounding algorithms", STOC
2002). Two fingerprints within Hamming distance d match in at least 8 - d of their eight bytes.
The index keeps a posting list for each position and byte value, and the Hamming distance is only
computed for candidate pairs that share enough posting lists to reach that minimum.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash

from rosterloom.llm.arrays import concat_ranges, run_offsets
from rosterloom.llm.linking import UnionFind

FINGERPRINT_BYTES = 8

# Matches Spark's xxhash64 seed so that shingle hashes can be reproduced in SQL.
_SEED = 42

# Per-batch limits on shingles and (approximately) on posting pairs.
_BATCH_SHINGLES = (1 << 16) - 1
_BATCH_PAIRS = 1 << 18


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Compute the SimHash of UTF-8 text, setting each bit that over half its shingle hashes set.

    Words are split on ASCII whitespace, with only A-Z lowercased. Text with fewer than
    ``shingle_words`` words forms a single shingle, and text with no words returns zero. The result
    is signed to match Spark's integer types.
    """
    words = (text or b"").lower().split()
    shingles = zip(
        *(islice(words, shift, None) for shift in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    votes = np.zeros(8 * FINGERPRINT_BYTES, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, _BATCH_SHINGLES), ">u8")):
        bits = np.unpackbits(hash_batch.view(np.uint8)).reshape(len(hash_batch), -1)
        votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
            hash_batch
        )
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "big", signed=True)


def connect_near(
    max_distance: int, batch: pa.RecordBatch, offsets: np.ndarray, forest: UnionFind
) -> None:
    """Connect rows in each tile whose fingerprints are within Hamming distance ``max_distance``.

    All rows in a tile share the bytes selected by ``mask``. These count as matches without being
    indexed, and must number fewer than the guaranteed minimum of matching bytes.
    """
    fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
    masks = batch["mask"].to_numpy().view(np.uint64)
    min_matches = (
        FINGERPRINT_BYTES - max_distance - np.bitwise_count(masks).astype(np.int64) // 8
    )
    rows, positions = np.nonzero(
        masks.view(np.uint8).reshape(-1, FINGERPRINT_BYTES) == 0
    )
    tile_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    byte_values = fingerprints.view(np.uint8).reshape(-1, FINGERPRINT_BYTES)[
        rows, positions
    ]
    posting_keys = (tile_ids[rows] * FINGERPRINT_BYTES + positions) * 256 + byte_values

    while len(rows):
        # Sort each posting list by component and pair postings only with later components. Skipping
        # pairs within a component makes large near-duplicate clusters cheap once they are merged.
        ranks = forest.roots[rows] * len(batch) + rows
        order = np.lexsort((ranks, posting_keys))
        rows = rows[order]
        posting_keys = posting_keys[order]
        ranks = ranks[order]
        candidate_starts = _run_ends(posting_keys, forest.roots[rows])
        candidate_counts = _run_ends(posting_keys) - candidate_starts

        rank_order = np.argsort(ranks)
        batch_cutoff = np.cumsum(candidate_counts[rank_order]).searchsorted(
            _BATCH_PAIRS, "right"
        )
        is_probe = ranks <= ranks[rank_order[max(batch_cutoff - 1, 0)]]
        left = np.repeat(rows[is_probe], candidate_counts[is_probe])
        right = rows[
            concat_ranges(candidate_starts[is_probe], candidate_counts[is_probe])
        ]
        pairs, match_counts = np.unique(left * len(batch) + right, return_counts=True)

        left, right = np.divmod(
            pairs[match_counts >= min_matches[pairs // len(batch)]], len(batch)
        )
        is_near = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        forest.unite(left[is_near], right[is_near])
        rows = rows[~is_probe]
        posting_keys = posting_keys[~is_probe]


def _run_ends(*keys: np.ndarray) -> np.ndarray:
    """Return the exclusive end offset of each row's run of equal keys."""
    offsets = run_offsets(*keys)
    return np.repeat(offsets[1:], np.diff(offsets))
