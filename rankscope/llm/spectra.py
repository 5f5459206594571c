"""Spectra of scatter matrices, kept up to date by rank-one updates.

A scatter matrix U diag(values) U' that gains weight * v v' has new eigenvalues: the roots of the
secular equation 1 + weight * sum(z**2 / (values - root)) = 0, where z = U'v. Old eigenvalues
separate them. Entries of z near zero, and equal eigenvalues, leave an eigenpair as it is; these
are taken out first (deflation).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

EPS = np.finfo(float).eps
STEPS = 100  # far more than the few that a root takes


class Spectrum(NamedTuple):
    """Count, exact sum and scatter matrix of vectors; eigenvalues ascend."""

    count: int
    total: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.total / max(self.count, 1)


def empty_spectrum(size: int) -> Spectrum:
    return Spectrum(0, np.zeros(size, dtype=np.int64), np.zeros(size), np.eye(size))


def secular_roots(poles: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(squares / (poles - root)) = 0 for ascending poles.

    Returns the pole nearest to each root and the distance from it, which keeps digits that the
    root itself would lose. Each step fits one fraction to the poles below a root and one to those
    above, and solves for where they balance; a step that leaves the root's interval halves it.
    """
    size = len(poles)
    upper = np.append(poles[1:], poles[-1] + squares.sum())
    middle = (poles + upper) / 2
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        right = 1 + (squares / (poles - middle[:, None])).sum(axis=1) < 0
        right[-1] = False
        place = np.arange(size) + right
        origin = poles[place]
        gaps = poles - origin[:, None]
        low, high = poles - origin, upper - origin
        low, high = np.where(right, middle - origin, low), np.where(right, high, middle - origin)
        high[-1] = upper[-1] - origin[-1]
        below = np.tri(size)
        near, far = poles - origin, np.append(poles[1:], np.inf) - origin
        root = (low + high) / 2
        for _ in range(STEPS):
            apart = gaps - root[:, None]
            terms = squares / apart
            slopes = terms / apart
            left_slope = (slopes * below).sum(axis=1)
            right_slope = slopes.sum(axis=1) - left_slope
            value = 1 + terms.sum(axis=1)
            done = np.abs(value) <= (size + 4) * EPS * (1 + np.abs(terms).sum(axis=1))
            if done.all():
                break
            low, high = np.where(value < 0, root, low), np.where(value < 0, high, root)
            to_near, to_far = near - root, far - root
            weight_near = to_near ** 2 * left_slope
            weight_far = np.where(np.isinf(to_far), 0, to_far ** 2 * right_slope)
            rest = value - to_near * left_slope - np.where(np.isinf(to_far), 0, to_far * right_slope)
            end = np.where(np.isinf(far), 0, far)
            # rest + weight_near / (near - x) + weight_far / (far - x) = 0, times both denominators
            b = np.where(np.isinf(far), rest * near + weight_near, rest * (near + end) + weight_near + weight_far)
            c = rest * near * end + weight_near * end + weight_far * near
            q = (b + np.copysign(np.sqrt(np.maximum(b * b - 4 * rest * c, 0)), b)) / 2
            first, second = np.where(np.isinf(far), b / rest, q / rest), c / q
            new = np.where((first > low) & (first < high), first, second)
            new = np.where((new > low) & (new < high), new, (low + high) / 2)
            root = np.where(done, root, new)
    return place, root


def updated(values: np.ndarray, vectors: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, ascending, and eigenvectors after adding v v'."""
    z = v @ vectors
    norm = z @ z
    if norm == 0:
        return values, vectors
    limit = 8 * EPS * max(values[-1], norm)
    tied = np.flatnonzero(np.diff(values) <= limit)
    if len(tied):
        vectors = vectors.copy()
        for run in np.split(tied, np.flatnonzero(np.diff(tied) > 1) + 1):
            # Within equal eigenvalues, turn the axes so that only the last one meets v.
            part = slice(run[0], run[-1] + 2)
            mirror = z[part].copy()
            length = np.copysign(np.linalg.norm(mirror), mirror[-1])
            mirror[-1] += length
            size = mirror @ mirror
            if size > 0:
                vectors[:, part] -= np.outer(vectors[:, part] @ mirror, 2 * mirror / size)
                z[part] = 0
                z[part.stop - 1] = -length
    active = np.flatnonzero(np.abs(z) * np.sqrt(norm) > limit)
    if not len(active):
        return values, vectors
    poles = values[active]
    place, away = secular_roots(poles, z[active] ** 2)
    # Root k minus pole j, without cancellation.
    apart = (poles[place] - poles[:, None]) + away
    # Weights for which the roots found are exact keep the new eigenvectors at right angles.
    between = poles - poles[:, None]
    np.fill_diagonal(between, 1)
    ratios = apart / between
    np.fill_diagonal(ratios, np.diagonal(apart))
    weights = np.sqrt(np.abs(np.prod(ratios, axis=1))) * np.sign(z[active])
    mix = weights[:, None] / apart
    mix /= np.linalg.norm(mix, axis=0)
    values, found = values.copy(), vectors.copy()
    values[active] = poles[place] + away
    found[:, active] = vectors[:, active] @ mix
    order = np.argsort(values, kind="stable")
    return values[order], found[:, order]


def with_vector(old: Spectrum, x: np.ndarray) -> Spectrum:
    """Add one integer vector."""
    values, vectors = old.values, old.vectors
    if old.count:
        values, vectors = updated(values, vectors, (x - old.mean) * np.sqrt(old.count / (old.count + 1)))
    return Spectrum(old.count + 1, old.total + x, values, vectors)


def joined(one: Spectrum, other: Spectrum) -> Spectrum:
    """The spectrum of both sets: an update for each eigenpair of the smaller set, and one for the
    distance of the means."""
    if one.count < other.count:
        one, other = other, one
    if not other.count:
        return one
    count = one.count + other.count
    values, vectors = updated(one.values, one.vectors,
                              (one.mean - other.mean) * np.sqrt(one.count / count * other.count))
    for value, vector in zip(other.values, other.vectors.T):
        if value > 0:
            values, vectors = updated(values, vectors, np.sqrt(value) * vector)
    return Spectrum(count, one.total + other.total, values, vectors)
