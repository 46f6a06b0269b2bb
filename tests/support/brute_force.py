"""Brute-force reference implementations that favor clarity over speed."""

from itertools import combinations


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            substitution_cost = prev_costs[column] + (left_char != right_char)
            costs.append(
                min(substitution_cost, prev_costs[column + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]


def is_within_two_edits(left, right):
    """Return whether the Levenshtein distance between two strings is at most 2."""
    exceeds_bound = abs(len(left) - len(right)) > 2 or len(set(left) ^ set(right)) > 4
    return not exceeds_bound and edit_distance(left, right) <= 2


def near_pairs(texts):
    pairs = combinations(sorted(set(texts)), 2)
    return [
        (left, right, edit_distance(left, right))
        for left, right in pairs
        if is_within_two_edits(left, right)
    ]


def find_connected_components(nodes, edges):
    """Return the set of connected components, each as a frozenset of nodes."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())
