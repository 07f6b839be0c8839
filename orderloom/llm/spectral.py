"""Symmetric eigendecomposition by spectral divide and conquer (Nakatsukasa and Higham, "Stable and efficient
spectral divide and conquer algorithms for the symmetric eigenvalue decomposition and the SVD", 2013).

The polar factor of a shifted symmetric matrix has the same eigenvectors, with eigenvalue 1 above the shift and -1
below. This gives the projector onto the upper invariant subspace, and both subspaces are then split recursively.
"""

import math

import numpy as np

_EPSILON = np.finfo(float).eps
_MAX_SHIFTS = 30


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues in descending order, and their unit eigenvectors as columns.

    Subspaces containing only smaller eigenvalues are never split. Repeated eigenvalues get an arbitrary but
    deterministic orthonormal basis of their eigenspace. The largest-magnitude entry of each eigenvector is positive.
    """
    rng = np.random.default_rng(0)
    scale = np.abs(matrix).max(initial=0) or 1.0
    eigenvalues = []
    eigenvectors = [np.empty((len(matrix), 0))]
    # Orthonormal bases of invariant subspaces, each with the matrix restricted to it. Largest eigenvalues are on top.
    stack = [(np.eye(len(matrix)), matrix / scale)]
    while stack and len(eigenvalues) < k:
        basis, block = stack.pop()
        if np.linalg.norm(block - np.diag(np.diag(block))) <= _tolerance(block):
            eigenvalues.extend(np.diag(block))
            eigenvectors.append(basis)
            continue
        for sub_basis in _split_spectrum(block, rng):
            sub_block = sub_basis.T @ block @ sub_basis
            stack.append((basis @ sub_basis, (sub_block + sub_block.T) / 2))
    order = np.argsort(-np.array(eigenvalues), kind="stable")[:k]
    leading_vectors = np.hstack(eigenvectors)[:, order]
    signs = [
        math.copysign(1, vector[np.abs(vector).argmax()])
        for vector in leading_vectors.T
    ]
    return np.array(eigenvalues)[order] * scale, leading_vectors * signs


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute a square matrix's nearest orthogonal matrix by QR-based dynamically weighted Halley iteration (QDWH).

    Each step maps the singular values in ``[lower_bound, 1]`` as close to 1 as a rational function of its degree can,
    so six iterations suffice for any matrix that is nonsingular in double precision.
    """
    size = len(matrix)
    factor = matrix / np.linalg.norm(matrix)
    lower_bound = _EPSILON
    while 1 - lower_bound > 10 * _EPSILON:
        gamma = math.cbrt(4 * (1 - lower_bound**2) / lower_bound**4)
        root = math.sqrt(1 + gamma)
        a = root + math.sqrt(
            2 - gamma + 2 * (2 - lower_bound**2) / (lower_bound**2 * root)
        )
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([math.sqrt(c) * factor, np.eye(size)])).Q
        factor = b / c * factor + (a - b / c) / math.sqrt(c) * q[:size] @ q[size:].T
        lower_bound *= (a + b * lower_bound**2) / (1 + c * lower_bound**2)
    return factor


def _split_spectrum(
    block: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal bases of the invariant subspaces below and above a shift inside the spectrum."""
    size, diagonal = len(block), np.diag(block)
    identity = np.eye(size)
    eigenvalue_std = np.linalg.norm(block - diagonal.mean() * identity) / math.sqrt(
        size
    )
    shift = np.median(diagonal)
    for _ in range(_MAX_SHIFTS):
        matrix_sign = polar_factor(block - shift * identity)
        projector = (identity + (matrix_sign + matrix_sign.T) / 2) / 2
        rank = round(np.trace(projector))
        if 0 < rank < size:
            basis = rng.standard_normal((size, rank))
            for _ in range(2):
                basis = np.linalg.qr(projector @ basis[:, :rank], mode="complete").Q
            upper, lower = basis[:, :rank], basis[:, rank:]
            if np.linalg.norm(lower.T @ block @ upper) <= _tolerance(block):
                return lower, upper
        # The shift coincides with an eigenvalue. Retry near the mean, which always has eigenvalues on both sides.
        shift = diagonal.mean() + rng.uniform(-1, 1) * eigenvalue_std / size
    raise np.linalg.LinAlgError("No shift splits the spectrum.")


def _tolerance(block: np.ndarray) -> float:
    return 8 * _EPSILON * math.sqrt(len(block)) * np.linalg.norm(block)
