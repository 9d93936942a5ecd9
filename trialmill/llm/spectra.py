"""Incremental eigendecomposition of a scatter matrix using rank-one updates.

Adding ``z z'`` to a matrix with eigenvalues ``d`` moves them to the roots of the *secular
equation* ``1 + sum(z[j] ** 2 / (d[j] - x)) = 0``, which interlace ``d`` (Bunch, Nielsen and Sorensen,
"Rank-one modification of the symmetric eigenproblem", 1978). Eigenpairs that are unaffected by the
update, or can be decoupled from it by a rotation, are *deflated* first.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np

_EPSILON = np.finfo(float).eps
# Fall back to pure bisection after this many interpolation steps.
_MAX_INTERPOLATION_STEPS = 30


@dataclass(frozen=True)
class Spectrum:
    """The count ``n``, ``mean`` and centred scatter matrix eigenpairs of a set of vectors.

    ``values`` holds the eigenvalues in ascending order, with their eigenvectors as columns of ``vectors``.
    """

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dimension: int) -> Spectrum:
        return cls(0, np.zeros(dimension), np.zeros(dimension), np.eye(dimension))

    def with_rows(self, rows: np.ndarray) -> Spectrum:
        """Return the spectrum updated with a batch of vectors, centred on the batch mean.

        QR decomposition reduces the batch to at most one row per dimension while preserving its
        scatter matrix. Each resulting row is applied as a rank-one update.
        """
        mean = rows[0] + (rows - rows[0]).mean(axis=0)
        return self._joined(len(rows), mean, np.linalg.qr(rows - mean, mode="r"))

    def merged(self, other: Spectrum) -> Spectrum:
        """Merge with another spectrum by applying one rank-one update for each of its eigenpairs."""
        return self._joined(
            other.n, other.mean, (other.vectors * np.sqrt(other.values)).T
        )

    def products(self, centre: np.ndarray, basis: np.ndarray) -> np.ndarray:
        """Sum the outer product of ``[1, *(vector - centre) @ basis]`` over all vectors."""
        projected_mean = np.append(1, (self.mean - centre) @ basis)
        scatter_factor = basis.T @ (self.vectors * np.sqrt(self.values))
        return self.n * np.outer(projected_mean, projected_mean) + np.pad(
            scatter_factor @ scatter_factor.T, (1, 0)
        )

    def _joined(self, n: int, mean: np.ndarray, updates: np.ndarray) -> Spectrum:
        total, mean_shift = self.n + n, mean - self.mean
        values, vectors = self.values, self.vectors
        # The last update adds the between-group scatter of the two means.
        for update in (*updates, mean_shift * np.sqrt(self.n * n / total)):
            values, vectors = rank_one_update(values, vectors, update)
        return Spectrum(total, self.mean + mean_shift * (n / total), values, vectors)


def rank_one_update(
    values: np.ndarray, vectors: np.ndarray, update: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenpairs after adding ``update``'s outer product. ``values`` must be non-negative."""
    z = update @ vectors
    scale = max(values[-1], z @ z)
    if scale == 0:
        return values, vectors
    values = values / scale
    z = z / np.sqrt(scale)
    vectors = vectors.copy()
    active = _deflate(values, z, vectors)
    if len(active):
        poles = values[active]
        gaps = _solve_secular(poles, z[active] ** 2)
        # The eigenvectors stay orthogonal if they are built from the update for which the computed
        # roots are exact (Gu and Eisenstat, 1994).
        spacings = poles[None, :] - poles[:, None]
        np.fill_diagonal(spacings, -1)
        rotation = (
            np.copysign(np.sqrt(np.prod(gaps / spacings, axis=0)), z[active]) / gaps
        )
        rotation /= np.linalg.norm(rotation, axis=1, keepdims=True)
        vectors[:, active] = vectors[:, active] @ rotation.T
        values[active] = poles - gaps.diagonal()
    order = np.argsort(values, kind="stable")
    return values[order] * scale, vectors[:, order]


def _deflate(values: np.ndarray, z: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return the indices of the non-deflated eigenpairs, for an update with norm at most 1.

    Within each run of equal eigenvalues, Givens rotations concentrate the update on the last one.
    Modifies ``z`` and ``vectors`` in place.
    """
    tolerance = 8 * _EPSILON
    active = np.flatnonzero(np.abs(z) * np.linalg.norm(z) > tolerance)
    repeated = np.flatnonzero(np.diff(values[active]) <= tolerance)
    for pair in np.column_stack([active[repeated], active[repeated + 1]]):
        norm = np.hypot(*z[pair])
        sine, cosine = z[pair] / norm
        vectors[:, pair] = vectors[:, pair] @ [[cosine, sine], [-sine, cosine]]
        z[pair] = 0, norm
    return np.delete(active, repeated)


def _solve_secular(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Solve the secular equation for all roots and return the matrix ``poles[j] - root[i]``.

    Each root is computed as an offset from the nearer pole to preserve precision in these differences.
    Each step interpolates using the two neighbouring poles (Li, "Solving secular equations stably
    and efficiently", 1994), falling back to bisection if the result would leave the bracket.
    """
    upper_bounds = np.append(poles[1:], poles[-1] + 4 * weights.sum())
    half_width = np.append(np.diff(poles) / 2, 2 * weights.sum())
    use_lower_pole = (
        1 + (weights / (poles - poles[:, None] - half_width[:, None])).sum(axis=1) >= 0
    )
    origin = np.where(use_lower_pole, poles, upper_bounds)
    sign = np.where(use_lower_pole, 1.0, -1.0)
    shifted_poles = poles - origin[:, None]
    lower_mask = np.tri(len(poles))
    low = np.zeros(len(poles))
    high = half_width
    distance = half_width
    for step in count():
        gaps = shifted_poles - (sign * distance)[:, None]
        terms = weights / gaps
        residual = 1 + terms.sum(axis=1)
        overshot = sign * residual > 0
        low = np.where(overshot, low, distance)
        high = np.where(overshot, distance, high)
        converged = np.abs(residual) <= 4 * _EPSILON * (1 + np.abs(terms).sum(axis=1))
        converged |= high - low <= 2 * _EPSILON * high
        if converged.all():
            return gaps
        slopes = terms / gaps
        slope = slopes.sum(axis=1)
        lower_slope = (slopes * lower_mask).sum(axis=1)
        left = gaps.diagonal()
        right = np.where(use_lower_pole, 2 * half_width - distance, distance)
        a = (left + right) * residual - left * right * slope
        b = left * right * residual
        c = residual - left * lower_slope - right * (slope - lower_slope)
        sqrt_disc = np.sqrt(np.abs(a * a - 4 * b * c))
        with np.errstate(divide="ignore", invalid="ignore"):
            candidate = distance + sign * np.where(
                a > 0, 2 * b / (a + sqrt_disc), (a - sqrt_disc) / (2 * c)
            )
        use_interpolation = (
            (candidate > low) & (candidate < high) & (step < _MAX_INTERPOLATION_STEPS)
        )
        bisection_point = np.where(low > 0, np.sqrt(low * high), high / 1024)
        distance = np.where(
            converged, distance, np.where(use_interpolation, candidate, bisection_point)
        )
