"""A BM25 index of benchmark items, and the overlap rule used to detect leaks in passages.

Terms are word bigrams, which unrelated passages rarely share. Each item's threshold is a lower
bound on the score of a passage with enough overlap, so retrieval has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from rosterloom.llm.arrays import Ragged, mix64, concat_ranges, run_offsets
from rosterloom.llm.wand import InvertedIndex
from rosterloom.llm.words import hash_ngrams

TERM_WORDS = 2

# Standard BM25 parameters.
_K1, _B = 1.2, 0.75

# An excerpt must match in full, so indexing a few of its rarest terms is enough to retrieve it.
_EXCERPT_TERMS = 4

# Approximate word limit per verification batch, counting both items and passages.
_BATCH_WORDS = 1 << 18


@dataclass(frozen=True)
class OverlapRule:
    """Criteria for a passage of ``passage_words`` words to leak an item. Passages overlap by half.

    An item word is covered if it is part of an n-gram of ``phrase_words`` words that also occurs in
    the passage. Words in boilerplate n-grams, such as instructions, are excluded. An n-gram is
    boilerplate if it occurs in at least ``stock_items`` items.

    The passage must cover ``share`` of the question, ``share`` of the answer, and ``min_words`` in
    total. For a long item, this applies to a half-passage window at the question-answer boundary.
    If that window has too few eligible words, the item's most distinctive half-passage excerpt must
    match verbatim instead. For a short item, the excerpt is the whole item.

    A question-only match requires at least ``run_words`` question words that are either consecutive
    or make up ``share`` of the question. An answer-only match is never a leak.
    """

    share: float = 0.7
    min_words: int = 8
    phrase_words: int = 4
    run_words: int = 13
    passage_words: int = 128
    stock_items: int = 4

    def __post_init__(self) -> None:
        if (
            not TERM_WORDS
            <= self.phrase_words
            <= self.run_words
            <= self.passage_words // 2
        ):
            raise ValueError(
                "a phrase must hold a term, and a run must fit into half a passage"
            )

    def share_of(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the number of words that must be covered for each word count."""
        return np.ceil(self.share * word_counts - 1e-9).astype(np.int64)

    def passages(self, words: Ragged) -> tuple[Ragged, np.ndarray]:
        """Return sliding windows that cover each text, and the text index of each window."""
        stride = self.passage_words // 2
        counts = np.maximum(-(-words.lengths // stride) - 1, 1)
        text_ids = np.repeat(np.arange(len(words)), counts)
        starts = concat_ranges(0, counts) * stride
        lengths = np.minimum(words.lengths[text_ids] - starts, self.passage_words)
        return words.spans(words.starts[text_ids] + starts, lengths), text_ids


@dataclass(frozen=True)
class TermStatistics:
    """Statistics over all items. ``holders`` is the document frequency of each term and n-gram."""

    n_items: int
    mean_words: float
    sorted_terms: np.ndarray
    holders: np.ndarray

    def holders_of(self, terms: np.ndarray) -> np.ndarray:
        """Return the number of items that contain each term or n-gram."""
        return self.holders[self.sorted_terms.searchsorted(terms)]

    def weights(
        self, terms: np.ndarray, term_freqs: np.ndarray, n_words: int
    ) -> np.ndarray:
        """Compute the BM25 weights of one item's distinct terms."""
        doc_freqs = self.holders_of(terms)
        idf = np.log1p((self.n_items - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = _K1 * (1 - _B + _B * n_words / self.mean_words)
        return idf * term_freqs * (_K1 + 1) / (term_freqs + length_norm)


class _WordRoles(NamedTuple):
    """An item's word masks, or word counts, for each role in the overlap rule."""

    question: np.ndarray
    answer: np.ndarray
    own_question: np.ndarray
    meeting_question: np.ndarray
    meeting_answer: np.ndarray
    excerpt: np.ndarray


class ItemIndex:
    """An index of items, each a non-empty sequence of word hashes with the question first."""

    def __init__(
        self,
        words: Ragged,
        question_lengths: np.ndarray,
        statistics: TermStatistics,
        rule: OverlapRule,
    ) -> None:
        self._words, self._rule = words, rule
        self._has_single_words = bool((words.lengths < TERM_WORDS).any())
        ngrams = hash_ngrams(words, rule.phrase_words)
        bigrams = hash_ngrams(words, TERM_WORDS)
        roles, postings, thresholds = [], [], []
        for item_id, item_words in enumerate(words):
            doc_freqs = statistics.holders_of(ngrams[item_id])
            roles.append(
                self._roles_of(len(item_words), question_lengths[item_id], doc_freqs)
            )
            item_terms = (
                bigrams[item_id] if len(item_words) >= TERM_WORDS else item_words
            )
            terms, _, term_ids, term_freqs = np.unique_all(item_terms)
            weights = statistics.weights(terms, term_freqs, len(item_words))
            positions, threshold = self._evidence(
                roles[-1], (weights / term_freqs)[term_ids]
            )
            indexed = np.unique(term_ids[positions])
            postings.append(
                (terms[indexed], np.full(len(indexed), item_id), weights[indexed])
            )
            thresholds.append(threshold)
        self._roles = Ragged(np.concatenate(roles, axis=1).T.copy(), words.offsets)
        self._index = InvertedIndex(
            *map(np.concatenate, zip(*postings)), np.array(thresholds)
        )

    def leaks(self, passages: Ragged) -> Iterator[list[np.ndarray]]:
        """Yield the passage, item, score, question overlap and answer overlap of verified hits."""
        queries = [hash_ngrams(passages, TERM_WORDS)] + [
            passages
        ] * self._has_single_words
        for hits in (hits for terms in queries for hits in self._index.retrieve(terms)):
            cumulative_words = np.cumsum(
                self._words.lengths[hits[1]] + self._rule.passage_words
            )
            for start, end in pairwise(
                run_offsets(cumulative_words // _BATCH_WORDS).tolist()
            ):
                passage_ids, item_ids, scores = (column[start:end] for column in hits)
                is_leak, *overlaps = self._verify(passages.take(passage_ids), item_ids)
                yield [
                    column[is_leak]
                    for column in (passage_ids, item_ids, scores, *overlaps)
                ]

    def anchors(self, statistics: TermStatistics) -> list[np.ndarray]:
        """Return anchor n-grams as hash, item and weight. Weights in a leak sum to at least 1.

        An n-gram's weight is the fraction of the required coverage it can contribute, so boilerplate
        has zero weight. An excerpt uses its rarest n-gram instead, with weight 1 even if it is
        boilerplate. Its item id is -1, so that items sharing the n-gram share a single anchor.
        """
        rule, anchors = self._rule, []
        ngrams = hash_ngrams(self._words, rule.phrase_words)
        kernel = np.ones(rule.phrase_words)
        for item_id, (words, item_ngrams) in enumerate(zip(self._words, ngrams)):
            if not len(item_ngrams):
                anchors.append(
                    (
                        hash_ngrams(self._words.take([item_id]), len(words)).values,
                        [-1],
                        [1.0],
                    )
                )
                continue
            roles = _WordRoles(*self._roles[item_id].T)
            sizes = _WordRoles(*self._roles[item_id].sum(axis=0))
            word_weights = (
                roles.own_question
                * (sizes.own_question >= rule.run_words)
                / rule.run_words
            )
            if sizes.excerpt:
                excerpt_ngrams = item_ngrams[
                    np.convolve(roles.excerpt, kernel, "valid") == len(kernel)
                ]
                anchors.append(
                    (
                        excerpt_ngrams[
                            [statistics.holders_of(excerpt_ngrams).argmin()]
                        ],
                        [-1],
                        [1.0],
                    )
                )
            else:
                boundary_mask = roles.meeting_question | roles.meeting_answer
                word_weights = np.maximum(
                    word_weights, boundary_mask / self._needed_at_meeting(sizes)
                )
            unique_ngrams, ngram_ids = np.unique(item_ngrams, return_inverse=True)
            weights = np.bincount(ngram_ids, np.convolve(word_weights, kernel, "valid"))
            nonzero = np.flatnonzero(weights)
            anchors.append(
                (
                    unique_ngrams[nonzero],
                    np.full(len(nonzero), item_id),
                    weights[nonzero],
                )
            )
        return [np.concatenate(column) for column in zip(*anchors)]

    def _needed_at_meeting(self, sizes: _WordRoles) -> int:
        """Return the minimum number of boundary words a question-and-answer match must cover."""
        required_counts = map(
            self._rule.share_of, (sizes.meeting_question, sizes.meeting_answer)
        )
        return max(sum(required_counts), self._rule.min_words)

    def _roles_of(
        self, length: int, question_length: int, doc_freqs: np.ndarray
    ) -> _WordRoles:
        rule, positions = self._rule, np.arange(length)
        content_mask = np.ones(length, bool)
        span = min(length, rule.passage_words // 2)
        boilerplate_starts = np.flatnonzero(doc_freqs >= rule.stock_items)
        content_mask[boilerplate_starts[:, None] + np.arange(rule.phrase_words)] = False

        start = min(max(question_length - span // 2, 0), length - span)
        question_mask = positions < question_length
        boundary_mask = content_mask & (start <= positions) & (positions < start + span)
        excerpt_mask = np.zeros(length, bool)
        if (
            boundary_mask.sum() < rule.min_words
            or not (boundary_mask & question_mask).any()
        ):
            rarity_cumsum = np.cumsum(
                np.pad(1 / doc_freqs, (1, length - len(doc_freqs)))
            )
            ngram_count = max(span - rule.phrase_words + 1, 1)
            start = (rarity_cumsum[ngram_count:] - rarity_cumsum[:-ngram_count])[
                : length - span + 1
            ].argmax()
            excerpt_mask[start : start + span], boundary_mask[:] = True, False
        masks = (
            content_mask & question_mask,
            boundary_mask & question_mask,
            boundary_mask & ~question_mask,
        )
        return _WordRoles(question_mask, ~question_mask, *masks, excerpt_mask)

    def _evidence(
        self, roles: _WordRoles, weights: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return the positions of the terms to index, and a lower bound on a leak's score."""
        rule = self._rule
        sizes = _WordRoles(*np.sum(roles, axis=1))

        def compute_score_bound(
            word_mask: np.ndarray, min_covered: int
        ) -> tuple[np.ndarray, float]:
            positions = np.flatnonzero(word_mask[:-1] | word_mask[1:])
            min_terms = -(-min_covered * (rule.phrase_words - 1) // rule.phrase_words)
            return positions, np.sort(weights[positions])[:min_terms].sum()

        if sizes.excerpt:
            positions = np.flatnonzero(roles.excerpt)[: max(sizes.excerpt - 1, 1)]
            positions = positions[np.argsort(-weights[positions])[:_EXCERPT_TERMS]]
            bounds = [(positions, weights[positions].sum())]
        else:
            boundary_mask = roles.meeting_question | roles.meeting_answer
            bounds = [
                compute_score_bound(boundary_mask, self._needed_at_meeting(sizes))
            ]
        if sizes.own_question >= rule.run_words:
            bounds.append(compute_score_bound(roles.own_question, rule.run_words))
        return np.concatenate([bound[0] for bound in bounds]), min(
            bound[1] for bound in bounds
        )

    def _verify(self, passages: Ragged, item_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the leak flag, question overlap and answer overlap of each passage-item pair."""
        rule = self._rule
        items = self._words.take(item_ids)
        roles = self._roles.take(item_ids)
        sizes = _WordRoles(*roles.sums(np.int64).T)
        masks = _WordRoles(*roles.values.T)
        excerpts = Ragged.of_lengths(items.values[masks.excerpt], sizes.excerpt)
        has_excerpt = np.zeros(len(item_ids), bool)
        for length in np.unique(sizes.excerpt[sizes.excerpt > 0]):
            rows = np.flatnonzero(sizes.excerpt == length)
            has_excerpt[rows] = _match_ngrams(
                excerpts.take(rows), passages.take(rows), length
            ).sums()

        ngram_matches = _match_ngrams(items, passages, rule.phrase_words)
        match_starts = concat_ranges(items.starts, ngram_matches.lengths)[
            ngram_matches.values
        ]
        is_covered = (masks.excerpt & has_excerpt[items.owners])[:, None]
        is_covered[match_starts[:, None] + np.arange(rule.phrase_words)] = True
        covered = _WordRoles(
            *Ragged(roles.values & is_covered, roles.offsets).sums(np.int64).T
        )
        has_question_and_answer = (
            (covered.meeting_question >= rule.share_of(sizes.meeting_question))
            & (covered.meeting_answer >= rule.share_of(sizes.meeting_answer))
            & (covered.meeting_question + covered.meeting_answer >= rule.min_words)
        )

        questions = Ragged(np.where(masks.own_question, items.values, 0), items.offsets)
        has_question = _match_ngrams(questions, passages, rule.run_words).sums() | (
            covered.own_question
            >= np.maximum(rule.share_of(sizes.own_question), rule.run_words)
        )
        overlaps = (covered[role] / np.maximum(sizes[role], 1) for role in range(2))
        return has_excerpt | has_question_and_answer | has_question, *overlaps


def _match_ngrams(items: Ragged, passages: Ragged, width: int) -> Ragged:
    """Flag each item's n-grams of ``width`` words that also occur in the corresponding passage."""
    item_ngrams = hash_ngrams(items, width)
    passage_ngrams = hash_ngrams(passages, width)
    is_match = np.isin(
        item_ngrams.values ^ mix64(item_ngrams.owners),
        passage_ngrams.values ^ mix64(passage_ngrams.owners),
    )
    return Ragged(is_match, item_ngrams.offsets)
