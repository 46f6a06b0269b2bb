"""A ternary search tree over sequences of turn ids, with aggregates for each prefix.

The structure follows Bentley and Sedgewick, "Fast algorithms for sorting and searching strings"
(SODA 1997). All operations are iterative, so the recursion limit does not cap sequence length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass


@dataclass(slots=True, eq=False)
class Node:
    """A prefix ending in ``turn``. ``lower`` and ``higher`` are siblings; ``equal`` is a child."""

    turn: int
    parent: Node | None = None
    depth: int = 0
    lower: Node | None = None
    equal: Node | None = None
    higher: Node | None = None
    first_member: int | None = None
    n_members: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0

    def add_members(self, min_id: int, count: int) -> None:
        self.first_member = (
            min_id if self.first_member is None else min(min_id, self.first_member)
        )
        self.n_members += count

    def lineage(self) -> list[Node]:
        """Return the nodes on the path from the root to this node, inclusive."""
        nodes = [self]
        while nodes[-1].parent:
            nodes.append(nodes[-1].parent)
        return nodes[::-1]


class TernaryTree:
    """A tree with the empty prefix at ``root`` and each sequence's terminal node in ``ends``."""

    def __init__(self, sequences: Sequence[Sequence[int]]) -> None:
        """Insert sorted, distinct sequences in median-first order to balance the sibling trees."""
        self.root = Node(turn=-1)
        self.ends = [self.root] * len(sequences)
        spans = [(0, len(sequences))]
        while spans:
            low, high = spans.pop()
            if low < high:
                median = (low + high) // 2
                self.ends[median] = self._insert(sequences[median])
                spans += [(low, median), (median + 1, high)]

    def accumulate(self, sizes: Sequence[int]) -> list[Node]:
        """Aggregate members, leaves and savings bottom-up, and return the nodes in that order.

        A shared prefix saves the size of its last turn, ``sizes[turn]``, for all but one member.
        """
        nodes = list(self._top_down())[::-1]
        for node in nodes:
            node.n_leaves += not node.n_children
            if parent := node.parent:
                node.saved += (node.n_members - 1) * sizes[node.turn]
                parent.add_members(node.first_member, node.n_members)
                parent.n_children += 1
                parent.n_leaves += node.n_leaves
                parent.saved += node.saved
        return nodes

    def _insert(self, sequence: Sequence[int]) -> Node:
        parent = self.root
        for depth, turn in enumerate(sequence, 1):
            parent.equal = node = parent.equal or Node(turn, parent, depth)
            while turn != node.turn:
                if turn < node.turn:
                    node.lower = node.lower or Node(turn, parent, depth)
                    node = node.lower
                else:
                    node.higher = node.higher or Node(turn, parent, depth)
                    node = node.higher
            parent = node
        return parent

    def _top_down(self) -> Iterator[Node]:
        stack = [self.root]
        while stack:
            yield (node := stack.pop())
            stack += filter(None, (node.lower, node.equal, node.higher))
