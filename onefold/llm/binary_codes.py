"""Binary quantization of randomly rotated unit vectors (one bit per dimension) for estimating inner products.

See Gao and Long, "RaBitQ: quantizing high-dimensional vectors with a theoretical error bound for approximate
nearest neighbor search", 2024.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

WORD_BITS = 64


def rotate_vectors(unit_vectors: np.ndarray, seed: int) -> np.ndarray:
    """Apply a random rotation to unit vectors. The output has one dimension per code bit."""
    return (unit_vectors @ _random_rotation_matrix(unit_vectors.shape[1], seed)).astype(
        np.float32
    )


def quantize(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed sign bits and correction factors of rotated unit vectors.

    The correction factor is the cosine similarity between a vector and its sign vector.
    """
    return (
        np.packbits(rotated > 0, axis=1),
        np.abs(rotated).sum(axis=1) / rotated.shape[1] ** 0.5,
    )


def estimate_inner_products(
    rotated_queries: np.ndarray, codes: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    """Return unbiased inner product estimates between queries (rows) and quantized vectors (columns)."""
    signs = 2 * np.unpackbits(codes, axis=1).astype(np.float32) - 1
    return rotated_queries @ (signs.T / (factors * signs.shape[1] ** 0.5))


def standard_errors(
    factors: np.ndarray, num_bits: int, inner_product: float | np.ndarray
) -> np.ndarray:
    """Return each code's standard error at a given true inner product. It shrinks as the product approaches 1."""
    return (
        np.sqrt(np.maximum(1 - factors**2, 0) * (1 - inner_product**2) / (num_bits - 1))
        / factors
    )


@lru_cache(maxsize=4)
def _random_rotation_matrix(dimensions: int, seed: int) -> np.ndarray:
    num_bits = -(-dimensions // WORD_BITS) * WORD_BITS
    q, r = np.linalg.qr(
        np.random.default_rng([seed, dimensions]).normal(size=(num_bits, dimensions))
    )
    return (q * np.sign(r.diagonal())).T
