"""Brute-force reference implementation of the nearest-neighbour search."""

import math
from collections import Counter


def shared_groups(first, second):
    return len(set(first.groups) & set(second.groups))


def distance(first, second, search):
    a = dict(zip(first.terms, first.weights))
    b = dict(zip(second.terms, second.weights))
    squared_l2 = math.fsum((a.get(term, 0) - b.get(term, 0)) ** 2 for term in a | b)
    n_shared = shared_groups(first, second)
    bonus = search.bonus * (n_shared if search.additive else min(n_shared, 1))
    return round(
        (squared_l2 / 2 if search.cosine else math.sqrt(squared_l2)) - bonus, 6
    )


def neighbours(queries, candidates, search):
    """Return (space, id, neighbour, distance, shared group count) rows, ranked per query."""
    rows = []
    id_sign = -1 if search.larger_id_first else 1
    for query in queries:
        eligible = [
            item
            for item in candidates
            if item.space == query.space and item.id != query.id
        ]
        scored = [
            (distance(query, item, search), id_sign * item.id, item)
            for item in eligible
        ]
        owner_counts, matches = Counter(), []
        for dist, _, item in sorted(scored):
            owner_counts[item.owner] += 1
            if dist <= search.radius and owner_counts[item.owner] <= (
                search.per_owner or math.inf
            ):
                matches.append(
                    (query.space, query.id, item.id, dist, shared_groups(query, item))
                )
        rows += matches[: search.k]
    return rows
