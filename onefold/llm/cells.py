"""Partition centred vectors into any number of cells so that nearby vectors share a cell.

Each cell combines a random direction in the even coordinates with a random direction in the odd coordinates, so
for n cells a vector is compared with only about 2 * sqrt(n) directions. See Babenko and Lempitsky, "The inverted
multi-index", 2012.
"""

from __future__ import annotations

from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa

from onefold.llm.arrays import list_array

MAX_MATRIX_ENTRIES = 1 << 21
FLOAT32_TOLERANCE = 1e-4


def assign_cells(
    vectors: np.ndarray, count: int, radius: float, seed: int
) -> tuple[np.ndarray, pa.Array]:
    """Assign centred vectors to approximately ``count`` cells.

    Return each vector's nearest cell and the cells to probe: those whose boundary with the nearest cell is
    within ``radius`` of the vector.
    """
    odd_count = isqrt(count)
    even_nearest, even_gaps, even_sq_dists = _find_nearest_directions(
        vectors[:, 0::2], -(-count // odd_count), 2 * seed
    )
    odd_nearest, odd_gaps, odd_sq_dists = _find_nearest_directions(
        vectors[:, 1::2], odd_count, 2 * seed + 1
    )

    def is_within_radius(gaps: np.ndarray, sq_dists: np.ndarray) -> np.ndarray:
        return gaps <= radius * np.sqrt(sq_dists) + FLOAT32_TOLERANCE

    row_indices, even_indices = is_within_radius(
        even_gaps, even_sq_dists + odd_sq_dists.max(axis=1, keepdims=True)
    ).nonzero()
    probe_rows = []
    probe_cells = []
    batch_size = MAX_MATRIX_ENTRIES // odd_count + 1
    for start in range(0, len(row_indices), batch_size):
        rows = row_indices[start : start + batch_size]
        even = even_indices[start : start + batch_size]
        probe_mask = is_within_radius(
            even_gaps[rows, even, None] + odd_gaps[rows],
            even_sq_dists[rows, even, None] + odd_sq_dists[rows],
        )
        candidates, odd = probe_mask.nonzero()
        probe_rows.append(rows[candidates])
        probe_cells.append(even[candidates] * odd_count + odd)
    bounds = np.concatenate(probe_rows).searchsorted(np.arange(len(vectors) + 1))
    return even_nearest * odd_count + odd_nearest, list_array(
        np.concatenate(probe_cells), bounds
    )


def _find_nearest_directions(
    subvectors: np.ndarray, count: int, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's nearest direction, and every direction's inner product gap and squared distance to it."""
    directions = _random_directions(subvectors.shape[1], count, seed)
    scores = subvectors.astype(np.float32) @ directions.T
    nearest = scores.argmax(axis=1)
    return (
        nearest,
        scores.max(axis=1, keepdims=True) - scores,
        np.maximum(2 - 2 * directions[nearest] @ directions.T, 0),
    )


@lru_cache(maxsize=4)
def _random_directions(dimensions: int, count: int, seed: int) -> np.ndarray:
    directions = np.random.default_rng([seed, dimensions, count]).standard_normal(
        (count, dimensions), np.float32
    )
    return directions / np.linalg.norm(directions, axis=1, keepdims=True)
