"""Synthetic sparse vectors and search configurations for tests."""

import math
import random
from typing import NamedTuple

from gamekin.functions.distances import SearchConfig

ITEM_SCHEMA = """space string, id bigint, terms array<bigint>, weights array<double>,
    groups array<bigint>, owner string"""

SEARCHES = {
    "plain": SearchConfig(5),
    "bonus": SearchConfig(5, bonus=3.0),
    "additive": SearchConfig(3, bonus=2.0, additive=True, larger_id_first=False),
    "varied": SearchConfig(5, bonus=3.0, per_owner=2),
    "cosine": SearchConfig(5, radius=0.999999, cosine=True),
    "radius": SearchConfig(radius=4.0, bonus=3.0),
}


class Item(NamedTuple):
    space: str
    id: int
    terms: list[int]
    weights: list[float]
    groups: list[int]
    owner: str | None


def make_random_items(n_items, seed):
    """Generate random sparse vectors that cover edge cases.

    A third are duplicates, some have many terms or none, and two spaces have very few items.
    """
    rng = random.Random(seed)
    items = []
    for item_id in range(n_items):
        max_terms = rng.choice([0, 1, 2, 5, 5, 8, 8, 12])
        terms = sorted({int(200 ** rng.random()) for _ in range(max_terms)})
        if item_id % 40 == 1:
            terms = sorted(rng.sample(range(1, 400), 150))
        scale = 1 + len(terms) // 30
        weights = [rng.choice([1, 1, 2]) * math.log(term) / scale for term in terms]
        groups = sorted(rng.sample(range(4), rng.choice([0, 0, 1, 3])))
        if item_id % 3 == 0:
            terms, weights, groups = [2, 7, 90], [0.7, 1.9, 4.5], [1]
        space = "alone" if item_id == 2 else "few" if item_id % 50 == 4 else "many"
        items.append(
            Item(
                space,
                item_id,
                terms,
                weights,
                groups,
                rng.choice([None, "a", "a", "b"]),
            )
        )
    return items


def make_themed_items(n_items, seed):
    """Generate game-like vectors with low-weight common terms and high-weight theme terms.

    A few items have no theme.
    """
    rng = random.Random(seed)
    items = []
    for item_id in range(n_items):
        vector = {
            term: rng.choice([0.4, 0.9, -0.9]) for term in rng.sample(range(12), 4)
        }
        if item_id % 25:
            first_term = 100 + 6 * rng.randrange(n_items // 20 + 1)
            term_offsets = rng.sample(range(6), rng.randint(2, 5))
            vector |= {first_term + offset: 4 + offset / 7 for offset in term_offsets}
        groups = sorted(rng.sample(range(4), rng.choice([0, 0, 0, 1, 2])))
        terms = sorted(vector)
        owner = rng.choice([None, "a", "a", "b", "c"])
        items.append(
            Item("s", item_id, terms, [vector[term] for term in terms], groups, owner)
        )
    return items


def normalize_items(items):
    return [
        item._replace(
            weights=[weight / math.hypot(*item.weights) for weight in item.weights]
        )
        for item in items
        if any(item.weights)
    ]
