"""Compute eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of the shifted matrix is +1 on the eigenvectors above the shift and -1 on those
below, so it gives the projector onto either group. The matrix is recursively restricted to each of
the two subspaces until it is diagonal (Nakatsukasa and Higham, "Stable and Efficient Spectral
Divide and Conquer Algorithms for the Symmetric Eigenvalue Decomposition and the SVD", 2013).
"""

from __future__ import annotations

import numpy as np

EPSILON = float(np.finfo(np.float64).eps)
MAX_SHIFTS = 20
# Below this weight an iteration is well conditioned, so it is stable without a QR decomposition.
MAX_SOLVED_WEIGHT = 100


def top_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the `k` largest eigenvalues in descending order and their unit eigenvectors as columns.

    Subspaces that contain none of them are not split further.
    """
    tolerance = 10 * EPSILON * np.linalg.norm(matrix)
    rng = np.random.default_rng(0)
    values = np.empty(0)
    vectors = np.empty((len(matrix), 0))
    pending_blocks = [(matrix, np.eye(len(matrix)))]
    while pending_blocks and len(values) < k:
        block, basis = pending_blocks.pop()
        if np.linalg.norm(block - np.diag(block.diagonal())) <= tolerance:
            values = np.append(values, block.diagonal())
            vectors = np.hstack([vectors, basis])
            continue
        for subspace in _split_spectrum(block, rng):
            restricted = subspace.T @ block @ subspace
            pending_blocks.append(((restricted + restricted.T) / 2, basis @ subspace))
    order = np.argsort(-values, kind="stable")[:k]
    return values[order], vectors[:, order]


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute a square matrix's orthogonal polar factor by dynamically weighted Halley iteration.

    The weights raise a lower bound on the singular values from EPSILON to 1 in six iterations.
    """
    size, lower_bound = len(matrix), EPSILON
    factor = matrix / np.linalg.norm(matrix)
    identity = np.eye(size)
    while 1 - lower_bound > 10 * EPSILON:
        a, b, c = _halley_weights(lower_bound)
        if c > MAX_SOLVED_WEIGHT:
            q = np.linalg.qr(np.vstack([np.sqrt(c) * factor, identity])).Q
            correction = q[:size] @ q[size:].T / np.sqrt(c)
        else:
            correction = np.linalg.solve(identity + c * factor.T @ factor, factor.T).T
        factor = b / c * factor + (a - b / c) * correction
        lower_bound = lower_bound * (a + b * lower_bound**2) / (1 + c * lower_bound**2)
    return factor


def _halley_weights(lower_bound: float) -> tuple[float, float, float]:
    gamma = np.cbrt(4 * (1 - lower_bound**2) / lower_bound**4)
    root = np.sqrt(1 + gamma)
    a = root + np.sqrt(2 - gamma + 2 * (2 - lower_bound**2) / (lower_bound**2 * root))
    b = (a - 1) ** 2 / 4
    return a, b, a + b - 1


def _split_spectrum(
    block: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal bases of the invariant subspaces below and above a shift in the spectrum.

    The median of the diagonal is tried first because it tends to bisect the spectrum. If it
    coincides with an eigenvalue, the split is retried with random shifts.
    """
    size, identity = len(block), np.eye(len(block))
    centred = block - np.median(block.diagonal()) * identity
    mean_eigenvalue = centred.trace() / size
    spread = np.linalg.norm(centred - mean_eigenvalue * identity) / size
    tolerance = 10 * EPSILON * np.sqrt(size) * np.linalg.norm(centred)
    for shift in (0, *(mean_eigenvalue + spread * rng.uniform(-1, 1, MAX_SHIFTS))):
        projector = (polar_factor(centred - shift * identity) + identity) / 2
        rank = round(projector.trace())
        basis = rng.standard_normal((size, size))
        for _ in range(2):
            basis = np.linalg.qr(projector @ basis[:, :rank], mode="complete").Q
        above, below = basis[:, :rank], basis[:, rank:]
        if 0 < rank < size and np.linalg.norm(below.T @ centred @ above) <= tolerance:
            return below, above
    raise np.linalg.LinAlgError("no shift separates the spectrum")
