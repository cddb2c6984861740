"""Leading eigenvalues and eigenvectors of a symmetric matrix that fits in memory."""

from __future__ import annotations

import numpy as np

#: Eigenvalues nearer to each other than this part of the largest may share directions.
CLUSTER = 1e-3
INVERSE_ITERATIONS = 4


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, and the mirrors that lead to it."""
    a, mirrors = np.array(matrix, float), []
    off = np.zeros(max(len(a) - 1, 0))
    for k in range(len(a) - 1):
        mirror, rest = a[k + 1 :, k].copy(), a[k + 1 :, k + 1 :]
        off[k] = -np.copysign(np.linalg.norm(mirror), mirror[0])
        mirror[0] -= off[k]
        if size := np.linalg.norm(mirror):
            mirror /= size
            image = rest @ mirror
            image -= (mirror @ image) * mirror
            rest -= 2 * (np.outer(mirror, image) + np.outer(image, mirror))
        mirrors.append(mirror)
    return a.diagonal().copy(), off, mirrors


def eigenvalues_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix are less than each of ``at``: the sign changes of its Sturm sequence."""
    tiny = np.finfo(float).tiny
    pivot = np.full(at.shape, np.inf)
    below = np.zeros(at.shape, int)
    for value, square in zip(diagonal, np.r_[0, off * off]):
        pivot = value - at - square / pivot
        pivot[np.abs(pivot) < tiny] = -tiny
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, each halved in to the last bit."""
    reach = np.abs(np.r_[off, 0]) + np.abs(np.r_[0, off])
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    high += np.abs(high) * 1e-15 + np.finfo(float).tiny
    place = len(diagonal) - np.arange(count)
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = eigenvalues_below(diagonal, off, middle) < place
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _solve(diagonal: np.ndarray, off: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Solve a tridiagonal system, exchanging neighbouring rows for the larger pivot; a pivot is ``least`` at least."""
    n, x = len(diagonal), right.copy()
    # Each row from its pivot on: pivot, next and the one after, which an exchange fills.
    rows = np.zeros((n, 3))
    row = np.array([diagonal[0], off[0] if n > 1 else 0, 0])
    for i in range(n - 1):
        after = np.array([off[i], diagonal[i + 1], off[i + 1] if i + 2 < n else 0])
        if abs(after[0]) > abs(row[0]):
            row, after = after, row
            x[i], x[i + 1] = x[i + 1], x[i]
        if abs(row[0]) < least:
            row[0] = least
        rows[i] = row
        factor = after[0] / row[0]
        x[i + 1] -= factor * x[i]
        row = np.array([after[1] - factor * row[1], after[2] - factor * row[2], 0])
    rows[-1] = row if abs(row[0]) >= least else (least, 0, 0)
    for i in range(n - 1, -1, -1):
        known = rows[i, 1 : n - i] @ x[i + 1 : i + 3]
        x[i] = (x[i] - known) / rows[i, 0]
    return x


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as rows, or as many as there are."""
    diagonal, off, mirrors = tridiagonal(matrix)
    count = min(count, len(diagonal))
    if not count:
        return np.empty(0), np.empty((0, len(diagonal)))
    values = leading_eigenvalues(diagonal, off, count)
    scale = np.abs(diagonal).max() + 2 * np.abs(np.r_[off, 0]).max()
    vectors = np.empty((count, len(diagonal)))
    for k, value in enumerate(values):
        near = vectors[:k][np.abs(values[:k] - value) <= CLUSTER * scale]
        vector = np.random.default_rng(k).standard_normal(len(diagonal))
        for _ in range(INVERSE_ITERATIONS):
            vector = _solve(diagonal - value, off, vector / np.linalg.norm(vector), np.finfo(float).eps * scale or 1.0)
            for _ in range(2):
                vector -= near.T @ (near @ vector)
        vectors[k] = vector / np.linalg.norm(vector)
    for k in range(len(mirrors) - 1, -1, -1):
        vectors[:, k + 1 :] -= 2 * np.outer(vectors[:, k + 1 :] @ mirrors[k], mirrors[k])
    return values, vectors
