"""Threshold retrieval from an inverted index with block-max WAND, vectorised across queries.

The method follows Ding and Suel, "Faster top-k document retrieval using block-max indexes"
(SIGIR 2011). Each iteration advances the cursors of all active queries by one pivot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from rosterloom.llm.arrays import Ragged, concat_ranges, run_offsets

# Weights are fixed-point fractions of their item's threshold, rounded up, so that sums are exact.
_THRESHOLD = 1 << 20

_POSTINGS_PER_BLOCK = 8


class InvertedIndex:
    """Finds every item whose total weight for a query's terms reaches that item's threshold."""

    def __init__(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        weights: np.ndarray,
        thresholds: np.ndarray,
    ) -> None:
        """Build the index from one or more postings, each a term hash, item index and weight."""
        self._thresholds = thresholds
        self._end = len(thresholds)
        self._vocabulary, term_ids = np.unique(terms, return_inverse=True)
        self._may_be_term = np.zeros(32 << len(self._vocabulary).bit_length(), bool)
        self._may_be_term[self._vocabulary & (len(self._may_be_term) - 1)] = True

        # Each posting list ends with a zero-weight sentinel past the last item.
        all_term_ids = np.arange(len(self._vocabulary))
        keys = np.concatenate(
            [self._key(term_ids, items), self._key(all_term_ids, self._end)]
        )
        quantized = np.ceil(weights / thresholds[items] * _THRESHOLD).astype(np.int64)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._weights = np.pad(quantized, (0, len(all_term_ids)))[order]
        self._terms, self._items = np.divmod(self._keys, self._end + 1)

        postings = Ragged(self._weights, run_offsets(self._terms))
        block_ids = concat_ranges(0, postings.lengths) // _POSTINGS_PER_BLOCK
        blocks = Ragged(self._weights, run_offsets(self._terms, block_ids))
        self._list_starts = postings.starts
        self._list_max = np.maximum.reduceat(self._weights, postings.starts)[
            postings.owners
        ]
        self._block_max = np.maximum.reduceat(self._weights, blocks.starts)[
            blocks.owners
        ]
        self._block_last = self._items[blocks.offsets[1:] - 1][blocks.owners]

    def retrieve(
        self, queries: Ragged
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of hits as (query, item, score) arrays, each with at most one per query.

        Duplicate terms in a query count once.
        """
        query_ids, cursors = self._open_cursors(queries)
        while len(cursors):
            query_ids, cursors, pivots = self._choose_pivots(query_ids, cursors)
            by_query = Ragged(cursors, run_offsets(query_ids))
            starts = by_query.starts
            group_ids = by_query.owners
            items = self._items[cursors]
            up_to_pivot = items <= pivots
            cursors[up_to_pivot] = self._seek(cursors[up_to_pivot], pivots[up_to_pivot])

            is_candidate = (
                np.add.reduceat(self._block_max[cursors] * up_to_pivot, starts)
                >= _THRESHOLD
            )
            to_score = np.flatnonzero(
                is_candidate[group_ids] & (self._items[cursors] == pivots)
            )
            scores = np.bincount(
                group_ids[to_score], self._weights[cursors[to_score]], len(starts)
            )
            if len(hits := np.flatnonzero(scores >= _THRESHOLD)):
                hit_queries = query_ids[starts[hits]]
                hit_items = pivots[starts[hits]]
                yield hit_queries, hit_items, scores[
                    hits
                ] / _THRESHOLD * self._thresholds[hit_items]

            # If the block maxima miss the threshold, skip ahead to the next block or later cursor.
            ends = np.where(up_to_pivot, self._block_last[cursors] + 1, items)
            skip_targets = np.minimum(np.minimum.reduceat(ends, starts), self._end)
            targets = np.where(is_candidate, pivots[starts] + 1, skip_targets)[
                group_ids
            ]
            needs_seek = self._items[cursors] < targets
            cursors[needs_seek] = self._seek(cursors[needs_seek], targets[needs_seek])

    def _open_cursors(self, queries: Ragged) -> tuple[np.ndarray, np.ndarray]:
        positions = np.flatnonzero(
            self._may_be_term[queries.values & (len(self._may_be_term) - 1)]
        )
        vocabulary_size = len(self._vocabulary)
        term_ids = (
            self._vocabulary.searchsorted(queries.values[positions]) % vocabulary_size
        )
        in_vocabulary = self._vocabulary[term_ids] == queries.values[positions]
        matched_query_ids = (
            queries.offsets.searchsorted(positions[in_vocabulary], "right") - 1
        )
        pair_keys = np.sort(
            matched_query_ids * vocabulary_size + term_ids[in_vocabulary]
        )
        query_ids, term_ids = np.divmod(
            pair_keys[run_offsets(pair_keys)[:-1]], vocabulary_size
        )
        return query_ids, self._list_starts[term_ids]

    def _choose_pivots(
        self, query_ids: np.ndarray, cursors: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find each query's first item that could reach the threshold. Drop queries with none."""
        order = np.argsort(self._key(query_ids, self._items[cursors]), kind="stable")
        query_ids = query_ids[order]
        cursors = cursors[order]
        bounds = Ragged(self._list_max[cursors], run_offsets(query_ids))
        group_ids = bounds.owners
        cumulative = np.cumsum(bounds.values)
        reached = (
            cumulative - (cumulative - bounds.values)[bounds.starts][group_ids]
            >= _THRESHOLD
        )
        pivots = np.minimum.reduceat(
            np.where(reached, self._items[cursors], self._end), bounds.starts
        )
        is_active = (pivots[group_ids] < self._end) & (self._items[cursors] < self._end)
        return query_ids[is_active], cursors[is_active], pivots[group_ids[is_active]]

    def _seek(self, cursors: np.ndarray, targets: np.ndarray) -> np.ndarray:
        return self._keys.searchsorted(self._key(self._terms[cursors], targets))

    def _key(self, major: np.ndarray, item: np.ndarray | int) -> np.ndarray:
        return major * (self._end + 1) + item
