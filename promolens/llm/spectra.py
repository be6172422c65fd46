"""Eigenvalues and eigenvectors kept up to date while vectors are added.

Adding a vector changes a scatter matrix by a matrix of rank one.  The new
eigenvalues are the zeros of a secular equation, one between any two old ones,
and the new eigenvectors follow from them.  Many vectors are first replaced by
as many as they have dimensions, with the same scatter.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Spectrum:
    """Number, sum and mean of some vectors, and the eigenvalues (ascending) and
    eigenvectors (columns) of their scatter around the mean."""

    n: int
    sums: np.ndarray
    mean: np.ndarray
    values: np.ndarray
    directions: np.ndarray

    @classmethod
    def empty(cls, sums: np.ndarray) -> Spectrum:
        return cls(0, sums * 0, np.zeros(len(sums)), np.zeros(len(sums)), np.eye(len(sums)))

    def add(self, vectors: np.ndarray) -> None:
        """Take in the rows of a matrix."""
        mean = vectors.mean(axis=0)
        rows = vectors - mean
        # The triangular factor of a matrix has the same scatter in fewer rows.
        self._take(np.linalg.qr(rows, mode="r") if len(rows) > len(mean) else rows, np.ones(len(rows)),
                   len(vectors), vectors.sum(axis=0), mean)

    def merge(self, other: Spectrum) -> None:
        """Take in the vectors of another spectrum, one direction after the other."""
        self._take(other.directions.T, other.values, other.n, other.sums, other.mean)

    def _take(self, rows: np.ndarray, weights: np.ndarray, n: int, sums: np.ndarray, mean: np.ndarray) -> None:
        """Add ``n`` vectors whose scatter around their ``mean`` is that of weighted ``rows``."""
        for row, weight in zip(rows, weights):
            self.values, self.directions = updated(self.values, self.directions, row, weight)
        total, step = self.n + n, mean - self.mean
        self.values, self.directions = updated(self.values, self.directions, step, self.n * n / total)
        self.n, self.sums, self.mean = total, self.sums + sums, self.mean + step * (n / total)


def updated(values: np.ndarray, directions: np.ndarray, vector: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors once ``weight`` * vector * vector' is added, for weights from 0."""
    z = directions.T @ vector
    size = float(np.sqrt(z @ z))
    small = 8 * np.finfo(float).eps * (abs(values[-1]) + weight * size * size)
    if weight * size * size <= small:
        return values, directions
    # Of equal eigenvalues, all but one can be given directions at right angles to the vector.
    change = np.flatnonzero(np.diff(values) > small) + 1
    for a, b in zip(np.append(0, change), np.append(change, len(values))):
        length = np.sqrt(z[a:b] @ z[a:b])
        if b - a > 1 and length > 0:
            mirror = z[a:b].copy()
            mirror[-1] += np.copysign(length, mirror[-1])
            directions = directions.copy()
            directions[:, a:b] -= np.outer(directions[:, a:b] @ mirror, mirror * (2 / (mirror @ mirror)))
            z[a:b - 1], z[b - 1] = 0, -np.copysign(length, z[b - 1])
    open_ = weight * np.abs(z) * size > small  # the others stay as they are
    poles, pulls = values[open_], weight * z[open_] ** 2
    found, gaps = _zeros(poles, pulls)
    # Weights for which the zeros found are exact keep the eigenvectors at right angles.
    between = poles[:, None] - poles
    np.fill_diagonal(between, 1)
    exact = np.sqrt(np.abs(np.prod(gaps / between, axis=0)))
    turn = (np.copysign(exact, z[open_]) / gaps).T
    turn /= np.sqrt((turn * turn).sum(axis=0))
    values, directions = values.copy(), directions.copy()
    values[open_], directions[:, open_] = found, directions[:, open_] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], directions[:, order]


def _zeros(poles: np.ndarray, pulls: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The zeros x of 1 + sum(pulls / (poles - x)), one above each pole, and the
    distances of each zero (row) from all poles (columns).

    Each zero is measured from the pole next to it.  Steps follow a function
    with the two poles around it; one that leaves the known bounds halves them.
    """
    n = len(poles)
    above = np.append(poles[1:], poles[-1] + pulls.sum())
    middle = (poles + above) / 2
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        upper = 1 + (pulls / (poles - middle[:, None])).sum(axis=1) < 0
        upper[-1] = False
        origin = np.where(upper, above, poles)
        low = np.where(upper, middle - above, 0.0)
        high = np.where(upper, 0.0, np.append(middle[:-1], above[-1]) - poles)
        away = poles - origin[:, None]
        first = np.tri(n, dtype=bool)
        left, right = away[np.arange(n), np.arange(n)], above - origin
        x = (low + high) / 2
        for _ in range(60):
            gaps = away - x[:, None]
            parts = pulls / gaps
            value = 1 + parts.sum(axis=1)
            close = np.abs(value) <= 4 * n * np.finfo(float).eps * (1 + np.abs(parts).sum(axis=1))
            if close.all():
                break
            low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
            slopes = parts / gaps
            below = (slopes * first).sum(axis=1)
            beyond = slopes.sum(axis=1) - below
            a, b = left - x, right - x
            c = value - a * below - b * beyond
            p, q = (a + b) * value - a * b * (below + beyond), a * b * value
            root = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
            new = x + np.where(p <= 0, (p - root) / (2 * c), 2 * q / (p + root))
            x = np.where(close, x, np.where((new > low) & (new < high), new, (low + high) / 2))
    return origin + x, x[:, None] - away
