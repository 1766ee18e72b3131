"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of a shifted matrix has eigenvalue 1 where the matrix lies
above the shift and -1 where it lies below, which gives the projectors on both
invariant subspaces. The matrix is restricted to each and split again.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(np.float64).eps


def polar_factor(matrix: np.ndarray, most_steps: int = 12) -> np.ndarray | None:
    """Orthogonal polar factor of a symmetric matrix by the dynamically weighted Halley iteration.

    Each step is a QR decomposition, so that nothing is inverted. None if the
    matrix is singular to working precision.
    """
    size = len(matrix)
    # the first bound holds for every matrix that isn't singular to working precision
    x, low = matrix / np.linalg.norm(matrix), EPS / 2
    for _ in range(most_steps):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))[0]
        before, x = x, b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        x = (x + x.T) / 2
        low = min(1.0, low * (a + b * low**2) / (1 + c * low**2))
        if 1 - low < 10 * EPS and np.linalg.norm(x - before) < np.cbrt(EPS):
            break
    return x if np.linalg.norm(x @ x - np.eye(size)) < 1e-10 * size else None


def _split(matrix: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of two invariant subspaces, or None if all eigenvalues are equal."""
    size = len(matrix)
    middle = np.trace(matrix) / size
    spread = np.linalg.norm(matrix - middle * np.eye(size))
    if spread <= 4 * EPS * size * scale:
        return None
    # eigenvalues lie on both sides of their mean; a shift that hits one is moved a little
    for nudge in (0, 1, -1, 3, -3, 7, -7):
        shifted = matrix - (middle + nudge * spread / (64 * size)) * np.eye(size)
        sign = polar_factor(shifted)
        above = 0 if sign is None else round((np.trace(sign) + size) / 2)
        if 0 < above < size:
            projector = (sign + np.eye(size)) / 2
            # the longest columns span the upper subspace; a second pass makes up for those nearly parallel
            start = projector[:, np.argsort(-np.diag(projector), kind="stable")]
            basis = np.linalg.qr(start)[0][:, :above]
            basis = np.linalg.qr(np.hstack([projector @ basis, np.eye(size)]))[0]
            return basis[:, :above], basis[:, above:]
    return None


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix."""
    scale = float(np.linalg.norm(matrix))
    done, waiting = [], [np.eye(len(matrix))]
    while waiting:
        basis = waiting.pop()
        own = basis.T @ matrix @ basis
        parts = _split((own + own.T) / 2, scale) if basis.shape[1] > 1 else None
        if parts is None:
            done.append(basis)
        else:
            waiting += [basis @ part for part in parts]
    vectors = np.linalg.qr(np.hstack(done))[0] if done else matrix
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
