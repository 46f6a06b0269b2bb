"""Minimal acyclic acceptors for word lists, and their composition with a one-edit transducer.

States are minimised in order of height (Revuz, "Minimisation of acyclic deterministic automata in
linear time", 1992). The counts on a path's arcs sum to the rank of its word, giving a perfect hash
(Lucchesi and Kowaltowski, "Applications of finite automata representing large vocabularies", 1993).
Traversal is vectorised across paths with NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from rosterloom.llm.arrays import Ragged, concat_ranges, run_offsets

# End-of-word label. It leads to the only final state and sorts before every character.
END_LABEL = 0
_ALPHABET_SIZE = 0x110001

# Approximate maximum number of paths through the composed automaton to traverse per batch.
_LOT_PATHS = 1 << 18


def encode_labels(words: list[str]) -> Ragged:
    """Encode each word as its code points plus one, terminated by the reserved ``END_LABEL``."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    labels = (
        np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int32) + 1
    )
    return Ragged.of_lengths(
        np.insert(labels, np.cumsum(lengths), END_LABEL), lengths + 1
    )


@dataclass(frozen=True)
class Acceptor:
    """A minimal deterministic automaton over several word lists, with one initial state per list.

    Attributes:
        initial: The initial state of each list.
        first_ranks: The global rank of each list's first word.
        sizes: The number of suffixes accepted from each state.
        arcs: The outgoing arcs of each state, encoded as ``state * _ALPHABET_SIZE + label``.
        targets: The target state of each arc.
        skips: The rank increment of each arc: the number of words reachable through earlier arcs
            of the same state.
    """

    initial: np.ndarray
    first_ranks: np.ndarray
    sizes: np.ndarray
    arcs: Ragged
    targets: np.ndarray
    skips: np.ndarray

    @classmethod
    def minimal(cls, words: Ragged, first_ranks: np.ndarray) -> Acceptor:
        """Build a minimal acceptor for sorted, distinct word lists starting at ``first_ranks``."""
        children, labels, first_words, sizes, heights = _build_trie(words, first_ranks)
        # Nodes are equivalent if they have the same arcs to equivalent nodes. Children always have
        # a lower height, so one bottom-up pass is enough.
        states = np.zeros(len(sizes), np.int64)
        representatives = []
        n_states = 0
        by_height = np.argsort(heights, kind="stable")
        for nodes in Ragged(by_height, run_offsets(heights[by_height])):
            child_nodes = children.take(nodes)
            signatures = (
                states[child_nodes.values] * _ALPHABET_SIZE + labels[child_nodes.values]
            )
            classes = (
                Ragged(signatures, child_nodes.offsets).to_binary().dictionary_encode()
            )
            states[nodes] = n_states + classes.indices.to_numpy()
            representatives.append(
                nodes[np.unique(states[nodes], return_index=True)[1]]
            )
            n_states += len(classes.dictionary)

        nodes = np.concatenate(representatives)
        child_nodes = children.take(nodes)
        arcs = Ragged(
            child_nodes.owners * _ALPHABET_SIZE + labels[child_nodes.values],
            child_nodes.offsets,
        )
        skips = first_words[child_nodes.values] - first_words[nodes][child_nodes.owners]
        initial = states[: len(first_ranks)]
        return cls(
            initial, first_ranks, sizes[nodes], arcs, states[child_nodes.values], skips
        )

    def leaving(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``states`` and the arc index of every outgoing arc."""
        counts = self.arcs.offsets[states + 1] - self.arcs.offsets[states]
        return np.repeat(np.arange(len(states)), counts), concat_ranges(
            self.arcs.offsets[states], counts
        )

    def labels(self, arcs: np.ndarray) -> np.ndarray:
        """Return the label of each arc."""
        return self.arcs.values[arcs] % _ALPHABET_SIZE

    def matching(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the (state, label) pairs that have an arc, and those arcs."""
        arc_keys = states * _ALPHABET_SIZE + labels
        arcs = self.arcs.values.searchsorted(arc_keys) % len(self.arcs.values)
        matched = np.flatnonzero(self.arcs.values[arcs] == arc_keys)
        return matched, arcs[matched]


def find_one_edit_pairs(acceptor: Acceptor) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in batches, the ranks of the word pairs in each list that are one edit apart.

    The acceptor is composed with a one-edit transducer and then with itself. The transducer copies
    a prefix, substitutes or deletes one character, and copies the suffix. The composition is built
    lazily, from each initial state paired with itself. Each unordered pair is emitted once:
    insertions are covered by the inverse deletion, a character is only substituted by a greater
    one, and only the last character in a run of equal ones is deleted.
    """
    states = acceptor.initial
    ranks = acceptor.first_ranks
    while len(states):
        # Before the edit both sides have consumed the same prefix, so they are in the same state.
        has_multiple_words = acceptor.sizes[states] > 1
        states = states[has_multiple_words]
        ranks = ranks[has_multiple_words]
        source_idx, arcs = acceptor.leaving(states)
        cumulative_paths = np.cumsum(acceptor.sizes[states[source_idx]])
        for start, end in pairwise(
            run_offsets(cumulative_paths // _LOT_PATHS).tolist()
        ):
            batch_idx = source_idx[start:end]
            edited_paths = _apply_edits(
                acceptor, states[batch_idx], ranks[batch_idx], arcs[start:end]
            )
            yield _complete_paths(acceptor, edited_paths)
        states = acceptor.targets[arcs]
        ranks = ranks[source_idx] + acceptor.skips[arcs]


def _apply_edits(
    acceptor: Acceptor, states: np.ndarray, ranks: np.ndarray, input_arcs: np.ndarray
) -> np.ndarray:
    """Substitute or delete each input arc's label, returning paths as in ``_advance_paths``."""
    path_idx, output_arcs = acceptor.leaving(states)
    input_arcs = input_arcs[path_idx]
    ranks = ranks[path_idx]
    substitutions = np.flatnonzero(
        (input_arcs < output_arcs) & (acceptor.labels(input_arcs) != END_LABEL)
    )
    candidates = np.flatnonzero(input_arcs != output_arcs)
    next_labels = acceptor.labels(output_arcs[candidates])
    matched, next_arcs = acceptor.matching(
        acceptor.targets[input_arcs[candidates]], next_labels
    )
    deletions = candidates[matched]

    left_arcs = np.concatenate([input_arcs[substitutions], next_arcs])
    left_ranks = np.concatenate(
        [ranks[substitutions], ranks[deletions] + acceptor.skips[input_arcs[deletions]]]
    )
    edits = np.concatenate([substitutions, deletions])
    return _advance_paths(
        acceptor, left_arcs, output_arcs[edits], left_ranks, ranks[edits]
    )


def _complete_paths(
    acceptor: Acceptor, paths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Follow matching labels until both states converge, then return one rank pair per suffix."""
    accepted = [paths[:, :0]]
    while paths.size:
        converged = paths[0] == paths[1]
        accepted.append(paths[:, converged])
        left_states, right_states, left_ranks, right_ranks = paths[:, ~converged]
        path_idx, input_arcs = acceptor.leaving(left_states)
        matched, output_arcs = acceptor.matching(
            right_states[path_idx], acceptor.labels(input_arcs)
        )
        path_idx = path_idx[matched]
        paths = _advance_paths(
            acceptor,
            input_arcs[matched],
            output_arcs,
            left_ranks[path_idx],
            right_ranks[path_idx],
        )
    states, _, left_ranks, right_ranks = np.concatenate(accepted, axis=1)
    return concat_ranges(left_ranks, acceptor.sizes[states]), concat_ranges(
        right_ranks, acceptor.sizes[states]
    )


def _advance_paths(
    acceptor: Acceptor,
    left_arcs: np.ndarray,
    right_arcs: np.ndarray,
    left_ranks: np.ndarray,
    right_ranks: np.ndarray,
) -> np.ndarray:
    targets, skips = acceptor.targets, acceptor.skips
    return np.stack(
        [
            targets[left_arcs],
            targets[right_arcs],
            left_ranks + skips[left_arcs],
            right_ranks + skips[right_arcs],
        ]
    )


def _build_trie(words: Ragged, first_ranks: np.ndarray) -> tuple:
    """Return each trie node's children, incoming label, first word rank, word count and height.

    Nodes are numbered breadth-first, so the roots of the word lists come first.
    """
    word_idx = words.owners
    char_idx = concat_ranges(0, words.lengths)
    prev_positions = np.arange(len(word_idx)) - words.lengths[word_idx - 1]
    differs = words.values != words.values.take(prev_positions, mode="clip")
    prefix_lengths = np.minimum.reduceat(
        np.where(differs, char_idx, len(word_idx)), words.starts
    )
    prefix_lengths[first_ranks] = -1

    # A word adds one node for each prefix longer than its common prefix with the previous word.
    n_added = words.lengths - prefix_lengths
    first_words = np.repeat(np.arange(len(words)), n_added)
    depths = concat_ranges(prefix_lengths + 1, n_added)
    node_keys = np.sort(depths * len(words) + first_words)
    depths, first_words = np.divmod(node_keys, len(words))
    labels = words.values[words.starts[first_words] + depths - 1]
    non_roots = np.arange(len(first_ranks), len(node_keys))
    parents = node_keys.searchsorted(node_keys[non_roots] - len(words), "right") - 1
    children = Ragged.of_lengths(
        non_roots, np.bincount(parents, minlength=len(node_keys))
    )

    visited = node_keys.searchsorted(char_idx * len(words) + word_idx, "right") - 1
    sizes = np.bincount(visited, minlength=len(node_keys))
    heights = np.zeros(len(node_keys), np.int64)
    np.maximum.at(heights, visited, words.lengths[word_idx] - char_idx)
    return children, labels, first_words, np.maximum(sizes, 1), heights
