"""Tests for the direction vectors that block-based search uses to group vectors into cells."""

import numpy as np
import pyarrow as pa

from gamekin.operators.blocks import _quantize_directions, _normalize_rows


def test_vectors_with_disjoint_terms_have_nearly_orthogonal_directions():
    terms = np.random.default_rng(1).integers(2**62, size=(600, 30))
    directions = _quantize_directions(
        pa.array(terms.tolist()), pa.array(np.ones(terms.shape).tolist())
    )
    directions = _normalize_rows(directions.astype(float))
    cosines = (directions @ directions.T)[np.triu_indices(len(directions), 1)]
    assert cosines.std() < 0.04
