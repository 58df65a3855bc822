"""Vector distance metrics and nearest-neighbour search configuration."""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SearchConfig:
    """Nearest-neighbour search parameters. Distances are rounded before comparison.

    Attributes:
        k: Maximum neighbours per query; None keeps all within the radius.
        radius: Maximum distance to a neighbour.
        bonus: Subtracted from the distance between vectors that share a group.
        additive: Subtract the bonus for each shared group instead of once.
        cosine: Use cosine distance (1 - cosine) instead of Euclidean. Requires unit vectors.
        per_owner: Maximum neighbours with the same `owner` in a list.
        larger_id_first: Break distance ties by descending id instead of ascending.
    """

    k: int | None = None
    radius: float = math.inf
    bonus: float = 0.0
    additive: bool = False
    cosine: bool = False
    per_owner: int | None = None
    larger_id_first: bool = True

    def __post_init__(self) -> None:
        if self.k is not None and self.k < 1:
            raise ValueError("k must be at least 1")
        if self.bonus < 0:
            raise ValueError("the bonus must not be negative")
        if self.per_owner is not None and (self.k is None or self.per_owner < 1):
            raise ValueError("per_owner must be at least 1 and needs k")

    @property
    def tie_order(self) -> str:
        return "descending" if self.larger_id_first else "ascending"

    def distances(
        self, sq_distances: np.ndarray, n_shared: np.ndarray | int = 0
    ) -> np.ndarray:
        """Compute unrounded distances from squared Euclidean distances and shared group counts."""
        sq_distances = np.maximum(sq_distances, 0)
        return (
            sq_distances / 2 if self.cosine else np.sqrt(sq_distances)
        ) - self._bonuses(n_shared)

    def squares(self, distances: np.ndarray, n_shared: np.ndarray) -> np.ndarray:
        """Convert back to squared Euclidean distances; the inverse of `distances`."""
        raw_distances = np.maximum(distances + self._bonuses(n_shared), 0)
        return 2 * raw_distances if self.cosine else raw_distances**2

    def _bonuses(self, n_shared: np.ndarray | int) -> np.ndarray:
        return self.bonus * (n_shared if self.additive else n_shared > 0)
