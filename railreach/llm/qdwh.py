"""Symmetric eigendecomposition by spectral divide and conquer (Nakatsukasa and Higham 2013).

The polar factor of the shifted matrix maps eigenvalues above the shift to +1 and those below it to
-1, which gives the projector onto the upper part of the spectrum. This splits the space into two
invariant subspaces, which are split recursively. The factor is computed with the QR-based
dynamically weighted Halley iteration (QDWH), which converges in at most six steps.
"""

from __future__ import annotations

import numpy as np

_EPSILON = np.finfo(np.float64).eps
_MAX_SHIFT_ATTEMPTS = 30


def eigenvalue_tolerance(matrix: np.ndarray) -> float:
    """Return the smallest eigenvalue gap that can be resolved in double precision."""
    return 10 * len(matrix) * _EPSILON * float(np.linalg.norm(matrix))


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the `count` largest eigenvalues in descending order and their unit eigenvectors.

    Eigenvectors are columns, signed so that their largest-magnitude entry is positive. Subspaces
    that contain only smaller eigenvalues are not split.
    """
    size = len(matrix)
    tolerance = eigenvalue_tolerance(matrix)
    rng = np.random.default_rng(0)
    values = []
    vectors = []
    subspaces = [(matrix, np.eye(size))] if size else []
    while subspaces and len(values) < count:
        block, basis = subspaces.pop()
        if np.linalg.norm(_shift_diagonal(block, block.diagonal().mean())) <= tolerance:
            values += [block.diagonal().mean()] * len(block)
            vectors += [
                vector * np.sign(vector[np.abs(vector).argmax()]) for vector in basis.T
            ]
        else:
            for sub_basis in _split_spectrum(block, tolerance, rng):
                subspaces.append(
                    (_symmetrize(sub_basis.T @ block @ sub_basis), basis @ sub_basis)
                )
    num_pairs = min(count, len(values))
    return (
        np.array(values[:num_pairs]),
        np.reshape(vectors[:num_pairs], (num_pairs, size)).T,
    )


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute the orthogonal polar factor of a symmetric matrix, which equals its matrix sign."""
    size = len(matrix)
    factor = matrix / np.linalg.norm(matrix)
    # All singular values lie between `low` and 1. Each step's weights maximize the next `low`.
    low = _EPSILON
    while low < 1 - 5 * _EPSILON:
        gamma = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + gamma)
        a = root + np.sqrt(8 - 4 * gamma + 8 * (2 - low**2) / (low**2 * root)) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(size)])).Q
        update = (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        factor = _symmetrize(b / c * factor + update)
        low = low * (a + b * low**2) / (1 + c * low**2)
    return factor


def _split_spectrum(
    block: np.ndarray, tolerance: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Find a shift and return orthonormal bases of the invariant subspaces below and above it."""
    size = len(block)
    mean_eigenvalue = block.diagonal().mean()
    shift = np.median(block.diagonal())
    for _ in range(_MAX_SHIFT_ATTEMPTS):
        projector = (polar_factor(_shift_diagonal(block, shift)) + np.eye(size)) / 2
        rank = round(projector.trace())
        if 0 < rank < size:
            sketch = np.linalg.qr(projector @ rng.normal(size=(size, rank))).Q
            upper, lower = np.hsplit(
                np.linalg.qr(projector @ sketch, "complete").Q, [rank]
            )
            if np.linalg.norm(lower.T @ block @ upper) <= tolerance:
                return lower, upper
        # The shift hit an eigenvalue. Any shift this near the mean has eigenvalues on both sides.
        shift = (
            mean_eigenvalue
            + rng.uniform(-1, 1)
            * np.linalg.norm(_shift_diagonal(block, mean_eigenvalue))
            / size
        )
    raise np.linalg.LinAlgError("No shift splits the spectrum.")


def _shift_diagonal(matrix: np.ndarray, shift: float) -> np.ndarray:
    return matrix - shift * np.eye(len(matrix))


def _symmetrize(matrix: np.ndarray) -> np.ndarray:
    return (matrix + matrix.T) / 2
