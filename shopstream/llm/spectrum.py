"""Eigendecomposition of a covariance that takes in one row after the other, and merges.

A :class:`Spectrum` holds the number of rows, their sums, and eigenvalues and eigenvectors of their scatter
(the covariance times the number). A centred row adds a matrix of rank one to the scatter. The new eigenvalues
are the roots of the secular equation ``1 + sum(z**2 / (d - x)) = 0``, one between each two old ones, where d
are the old eigenvalues and z is the row in the old eigenvectors; parts of z that are zero, and equal
eigenvalues, are set aside first (deflation).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EPS = np.finfo(float).eps
#: Steps to a root at most, and the relative step that ends them: a step is off by about the square of the one before.
STEPS, SETTLED = 60, 1e-9


def secular_roots(d: np.ndarray, z2: np.ndarray) -> np.ndarray:
    """``d[i] - root[j]`` for the roots of ``1 + sum(z2 / (d - x)) = 0``; ``d`` ascends strictly and ``z2`` is over zero.

    A root is sought by its distance from the nearer old eigenvalue, as the difference of two close numbers would lose
    digits. Each step solves the equation with what is left and right of the root replaced by one pole each.
    """
    n = len(d)
    upper = np.r_[d[1:], d[-1] + z2.sum()]
    gap, every = upper - d, np.arange(n)

    left = np.tri(n).T  # for each root, the poles up to its own

    def parts(delta: np.ndarray) -> tuple:
        terms = z2[:, None] / delta
        slopes, low = terms / delta, terms * left
        low_slope = (slopes * left).sum(0)
        low, both = low.sum(0), terms.sum(0)
        return low, both - low, low_slope, slopes.sum(0) - low_slope

    middle = d[:, None] - d[None, :] - gap / 2
    low, high, *_ = parts(middle)
    right = (1 + low + high < 0) & (every < n - 1)  # the root is in the right half
    origin = np.where(right, upper, d)
    base = d[:, None] - origin[None, :]
    lowest, highest = np.where(right, -gap / 2, 0), np.where(right, 0, np.where(every < n - 1, gap / 2, gap))
    x = (lowest + highest) / 2
    for _ in range(STEPS):
        delta = base - x
        low, high, low_slope, high_slope = parts(delta)
        value = 1 + low + high
        lowest, highest = np.where(value < 0, x, lowest), np.where(value >= 0, x, highest)
        own, following = delta[every, every], (upper - origin) - x
        s, t = own**2 * low_slope, following**2 * high_slope
        c = 1 + low - own * low_slope + high - following * high_slope
        # c + s / (own - step) + t / (following - step) = 0
        b = c * (own + following) + s + t
        e = own * following * value
        root = np.sqrt(np.maximum(b * b - 4 * c * e, 0))
        with np.errstate(all="ignore"):
            step = np.where(b > 0, 2 * e / (b + root), (b - root) / (2 * c))
        new = x + step
        settled = np.abs(step) <= SETTLED * np.abs(x)
        new = np.where(settled | (new > lowest) & (new < highest), new, (lowest + highest) / 2)
        x = new
        if settled.all():
            break
    return base - x


def rank_one(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending eigenvalues, and eigenvectors as columns, of the matrix that has the given ones plus ``outer(row, row)``."""
    z = row @ vectors
    scale = max(values[-1], z @ z)
    if scale == 0:
        return values, vectors
    limit, vectors, values = 8 * EPS * scale, vectors.copy(), values.copy()
    for i in np.flatnonzero(np.diff(values) <= limit):  # turn the pair so that only the second meets the row
        length = np.hypot(z[i], z[i + 1])
        if length > 0:
            c, s = z[i + 1] / length, z[i] / length
            vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
            z[i], z[i + 1] = 0, length
    met = np.flatnonzero(z**2 > limit * EPS)
    met = met[np.r_[np.diff(values[met]) > 0, True]] if len(met) else met
    if len(met):
        d = values[met]
        delta = secular_roots(d, z[met] ** 2)
        # the row for which these roots are exact, so that the eigenvectors are orthogonal
        ratio = -delta / np.where(np.eye(len(d), dtype=bool), 1, d[:, None] - d[None, :])
        weights = np.sqrt(np.abs(ratio.prod(1))) * np.sign(z[met])
        turned = weights[:, None] / delta
        turned /= np.linalg.norm(turned, axis=0)
        vectors[:, met] = vectors[:, met] @ turned
        values[met] = d - np.diag(delta)
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    count: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(0, np.zeros(width, np.int64), np.zeros(width), np.eye(width))

    def take(self, rows: np.ndarray) -> None:
        for row in rows:
            self.values, self.vectors = rank_one(self.values, self.vectors, row)

    def between(self, count: int, sums: np.ndarray) -> np.ndarray:
        """The row that makes up for the distance between the means of this and of other rows."""
        apart = sums / count - self.sums / self.count
        return apart * np.sqrt(self.count * count / (self.count + count))

    def add(self, count: int, sums: np.ndarray, scatter_rows: np.ndarray) -> None:
        """Takes in ``count`` rows with these sums, whose scatter is that of ``scatter_rows`` about zero."""
        if count:
            if self.count:
                self.take(self.between(count, sums)[None, :])
            self.take(scatter_rows)
            self.count, self.sums = self.count + count, self.sums + sums

    def add_rows(self, rows: np.ndarray) -> None:
        """Takes in rows of whole numbers. More rows than dimensions are first turned into as many rows
        as dimensions with the same scatter, so that each of those costs one update."""
        if len(rows):
            sums = rows.sum(0)
            centred = rows - sums / len(rows)
            self.add(len(rows), sums, np.linalg.qr(centred, mode="r") if len(rows) > rows.shape[1] else centred)

    def merge(self, other: Spectrum) -> None:
        self.add(other.count, other.sums, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)
