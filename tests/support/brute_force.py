"""Naive, quadratic-time reference implementations of the operators."""

from fractions import Fraction
from itertools import combinations


def jaccard_similarity(left, right):
    left, right = set(left), set(right)
    return Fraction(len(left & right), len(left | right) or 1)


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def similar_pairs(records, threshold_percent):
    """Return the key pairs of compatible (key, scope, kind, tokens) records that meet the Jaccard threshold."""
    return [
        (key_a, key_b)
        for (key_a, scope_a, kind_a, a), (key_b, scope_b, kind_b, b) in combinations(
            records, 2
        )
        if scope_a == scope_b
        and (kind_a == kind_b or None in (kind_a, kind_b))
        and jaccard_similarity(a, b) * 100 >= threshold_percent
    ]


def find_similarity_groups(records, threshold_percent):
    return find_connected_components(
        [key for key, *_ in records], similar_pairs(records, threshold_percent)
    )


def group_by_label(assignments):
    """Group (member, label) pairs by label and return the sorted member lists."""
    groups = {}
    for member, label in assignments:
        groups.setdefault(label, set()).add(member)
    return sorted(map(sorted, groups.values()))


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )
