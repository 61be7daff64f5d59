"""Binary quantization with an error bound (RaBitQ: Gao and Long 2024), for use on executors.

A vector's residual from a centroid is randomly rotated and quantized to one sign bit per dimension.
Two correction factors are stored with it: the residual's norm and its cosine similarity to the sign
vector. Because the rotation is random, the inner product estimate is unbiased for any data and has
a known standard error, which gives a lower bound for every estimated distance.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Bits per dimension in a quantized query. Each bit costs one AND and popcount pass per estimate.
QUERY_BITS = 4
_WORD_BITS = 64


class BinaryCodes(NamedTuple):
    """Per-vector sign bits in 64-bit words, residual norm, and cosine similarity to the signs."""

    words: np.ndarray
    radius: np.ndarray
    alignment: np.ndarray

    def take(self, indices: np.ndarray) -> BinaryCodes:
        return BinaryCodes(*(column[indices] for column in self))


def random_rotation(dimension: int, seed: int) -> np.ndarray:
    """Sample a uniformly random orthonormal matrix that pads the dimension to a multiple of 64."""
    padded_dim = -(-dimension // _WORD_BITS) * _WORD_BITS
    q, r = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((padded_dim, dimension))
    )
    return (q * np.sign(np.diag(r))).T


def encode(residuals: np.ndarray, rotation: np.ndarray) -> BinaryCodes:
    unit_vectors, norms = _normalize_and_rotate(residuals, rotation)
    alignment = np.abs(unit_vectors).sum(axis=1) / np.sqrt(rotation.shape[1])
    return BinaryCodes(
        _pack_bits(unit_vectors > 0), norms, np.where(alignment > 0, alignment, 1.0)
    )


def estimate_distances(
    query_residuals: np.ndarray, codes: BinaryCodes, rotation: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated squared distance and its standard error for each (query, code) pair."""
    padded_dim = rotation.shape[1]
    unit_vectors, norms = _normalize_and_rotate(query_residuals, rotation)
    min_values = unit_vectors.min(axis=1, keepdims=True)
    step_size = (unit_vectors.max(axis=1, keepdims=True) - min_values) / (
        2**QUERY_BITS - 1
    )
    quantized = np.rint(
        (unit_vectors - min_values) / np.where(step_size > 0, step_size, 1.0)
    ).astype(np.uint8)

    # Sum each query's quantized values over the dimensions where the code's bit is set.
    masked_sums = np.zeros((len(query_residuals), len(codes.words)), np.int32)
    for bit in reversed(range(QUERY_BITS)):
        masked_sums <<= 1
        for query_word, code_word in zip(
            _pack_bits(quantized >> bit & 1).T, codes.words.T
        ):
            masked_sums += np.bitwise_count(query_word[:, None] & code_word)
    sign_sums = 2.0 * np.bitwise_count(codes.words).sum(axis=1) - padded_dim
    quantized_sums = quantized.sum(axis=1, keepdims=True, dtype=np.int32)
    dot_products = (
        step_size * (2 * masked_sums - quantized_sums) + min_values * sign_sums
    )

    scale = np.outer(2 * norms, codes.radius / codes.alignment)
    estimate = (
        norms[:, None] ** 2
        + codes.radius**2
        - scale * (dot_products / np.sqrt(padded_dim))
    )
    code_variance = np.maximum(1 - codes.alignment**2, 0) / (padded_dim - 1)
    return estimate, scale * np.sqrt(code_variance + step_size**2 / 12)


def _normalize_and_rotate(
    residuals: np.ndarray, rotation: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(residuals, axis=1)
    return residuals / np.where(norms > 0, norms, 1.0)[:, None] @ rotation, norms


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=1, bitorder="little")).view(
        "<u8"
    )
