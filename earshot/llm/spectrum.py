"""Compute the leading eigenpairs of a covariance matrix by spectrum slicing (Parlett, 1980).

By Sylvester's law of inertia, the LDL^T factorization of `matrix - shift * I` has one positive pivot for
each eigenvalue above the shift. Bisection on these counts isolates an eigenvalue, Rayleigh quotient
iteration converges to it cubically, and two more counts verify its position in the spectrum. Each pair
takes about a dozen factorizations, regardless of how many vectors were aggregated into the matrix.
"""

from __future__ import annotations

import numpy as np

_PIVOT_RATIO = (1 + 17**0.5) / 8
_MAX_ITERATIONS = 10
_MAX_ATTEMPTS = 64
_NOISE_TOLERANCES = 64


def find_leading_eigenpairs(
    matrix: np.ndarray, n_eigenpairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `n_eigenpairs` largest eigenvalues, descending, and their unit eigenvectors as rows.

    Numerically zero eigenvalues are omitted, so fewer may be returned. Repeated eigenvalues get an arbitrary
    orthonormal basis of their eigenspace. The largest-magnitude entry of each vector is positive.
    """
    values, vectors = [], np.zeros((0, len(matrix)))
    if not matrix.any():
        return np.array(values), vectors
    scale = np.abs(matrix).sum(axis=1).max()
    spectrum = _Spectrum(matrix / scale)
    for k in range(1, min(n_eigenpairs, spectrum.rank) + 1):
        value, vector = spectrum.eigenpair(k, vectors)
        values.append(value * scale)
        vectors = np.vstack(
            [vectors, vector * np.sign(vector[np.abs(vector).argmax()])]
        )
    return np.array(values), vectors


def count_eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """Count the eigenvalues of a symmetric matrix that exceed `shift`, using only the D factor of LDL^T."""
    submatrix = matrix - shift * np.eye(len(matrix))
    n_positive = 0
    while len(submatrix):
        size = _swap_pivot(submatrix)
        pivot = submatrix[:size, :size]
        below = submatrix[size:, :size]
        submatrix = submatrix[size:, size:]
        # A 2x2 pivot is chosen only if it has one positive and one negative eigenvalue.
        n_positive += bool(size == 2 or pivot[0, 0] > 0)
        if below.any():
            submatrix -= below @ np.linalg.solve(pivot, below.T)
    return n_positive


def _swap_pivot(submatrix: np.ndarray) -> int:
    """Swap a stable pivot to the top left in place and return its size (Bunch and Kaufman, 1977)."""
    diagonal = abs(submatrix[0, 0])
    column = np.abs(submatrix[1:, 0])
    column_max = column.max(initial=0)
    if diagonal >= _PIVOT_RATIO * column_max:
        return 1
    pivot_row = 1 + column.argmax()
    off_diagonal_max = np.delete(np.abs(submatrix[pivot_row]), pivot_row).max()
    if diagonal * (off_diagonal_max / column_max) >= _PIVOT_RATIO * column_max:
        return 1
    size = (
        1
        if abs(submatrix[pivot_row, pivot_row]) >= _PIVOT_RATIO * off_diagonal_max
        else 2
    )
    submatrix[[size - 1, pivot_row]] = submatrix[[pivot_row, size - 1]]
    submatrix[:, [size - 1, pivot_row]] = submatrix[:, [pivot_row, size - 1]]
    return size


class _Spectrum:
    """Eigensolver for a matrix whose eigenvalues are at most 1. Caches eigenvalue counts by shift."""

    def __init__(self, matrix: np.ndarray) -> None:
        self._matrix = matrix
        self._tolerance = 16 * len(matrix) * np.finfo(float).eps
        self._counts = {2.0: 0}
        self._random = np.random.default_rng(0)
        self.rank = self._count(_NOISE_TOLERANCES * self._tolerance)

    def eigenpair(self, k: int, prev_vectors: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the k-th largest eigenpair, halving the interval and retrying if iteration misses it."""
        for _ in range(_MAX_ATTEMPTS):
            low, high = self._isolate(k)
            value, vector, residual = self._iterate((low + high) / 2, prev_vectors)
            if residual <= self._tolerance and self._has_number(value, k, low, high):
                return value, vector
            self._count((low + high) / 2)
        raise ArithmeticError(f"eigenvalue {k} could not be certified")

    def _count(self, shift: float) -> int:
        if shift not in self._counts:
            self._counts[shift] = count_eigenvalues_above(self._matrix, shift)
        return self._counts[shift]

    def _isolate(self, k: int) -> tuple[float, float]:
        """Bisect to an interval containing only the k-th largest eigenvalue and any numerically equal ones."""
        while True:
            low = max(shift for shift, count in self._counts.items() if count >= k)
            high = min(shift for shift, count in self._counts.items() if count < k)
            if (
                self._counts[low] - self._counts[high] == 1
                or high - low <= self._tolerance
            ):
                return low, high
            self._count((low + high) / 2)

    def _iterate(
        self, shift: float, prev_vectors: np.ndarray
    ) -> tuple[float, np.ndarray, float]:
        """Run Rayleigh quotient iteration orthogonal to `prev_vectors`, until one step past convergence."""
        matrix = self._matrix
        identity = np.eye(len(self._matrix))
        vector = self._random.normal(size=len(matrix))
        residual = np.inf
        for _ in range(_MAX_ITERATIONS):
            converged = residual <= self._tolerance
            try:
                vector = np.linalg.solve(matrix - shift * identity, vector)
            except np.linalg.LinAlgError:
                vector = np.linalg.solve(
                    matrix - (shift + self._tolerance / 4) * identity, vector
                )
            for _ in range(2):
                vector -= prev_vectors.T @ (prev_vectors @ vector)
                vector /= np.linalg.norm(vector)
            shift = vector @ matrix @ vector
            residual = np.linalg.norm(matrix @ vector - shift * vector)
            if converged:
                break
        return shift, vector, residual

    def _has_number(self, value: float, k: int, low: float, high: float) -> bool:
        """Check that a converged value is the k-th largest eigenvalue, using the counts on either side."""
        below = value - 2 * self._tolerance
        above = value + 2 * self._tolerance
        return (
            low < above
            and below < high
            and self._count(above) < k <= self._count(below)
        )
