"""Similarity metrics, sketches and k-means cells used to prune search candidates."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from reelkin.functions.vectors import SCORE_SCALE
from reelkin.operators.arrays import (
    chunk_slices,
    l2_norms_float32,
    to_scaled_scores,
    row_dots,
)

CHUNK_ROWS = 4096
_SKETCH_ENERGY = 0.975
_KMEANS_ITERATIONS = 6
_SCORES_PER_STEP = 2**17


@dataclass(frozen=True)
class Metric:
    """A similarity metric: cosine or dot product, optionally rounded."""

    cosine: bool
    rounded: bool

    @property
    def half_step(self) -> float:
        """The maximum rounding error of a score."""
        return 0.5 / SCORE_SCALE if self.rounded else 0.0

    def least_gain(self, search_radius: float) -> float:
        """Return the minimum improvement over the k-th score that justifies further search.

        Exact search must find the lowest ids among ties. Approximate search accepts any of them,
        which avoids an all-pairs comparison within large groups of near-duplicates.
        """
        return 0.0 if search_radius == np.inf else 2 * self.half_step

    def divisors(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's normalization factor: its L2 norm for cosine, otherwise 1."""
        return l2_norms_float32(vectors) if self.cosine else np.ones(len(vectors))

    def points(self, vectors: np.ndarray) -> np.ndarray:
        """Convert candidates to float32 points for ranking by dot product with a unit query."""
        return directions(vectors) if self.cosine else vectors.astype(np.float32)

    def finish(self, scores: np.ndarray) -> np.ndarray:
        """Round raw scores if rounding is enabled."""
        return to_scaled_scores(scores) / SCORE_SCALE if self.rounded else scores + 0.0


ROUNDED_COSINE = Metric(cosine=True, rounded=True)
COSINE = Metric(cosine=True, rounded=False)
DOT = Metric(cosine=False, rounded=False)


def directions(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize vectors as float32. Zero vectors stay zero."""
    norms = l2_norms_float32(vectors)
    return np.divide(vectors, np.where(norms > 0, norms, 1)[:, None], dtype=np.float32)


def float32_error_bound(dim: int) -> float:
    """Return an upper bound on the relative error of a float32 dot product of length ``dim``."""
    return (dim + 16) * 2.0**-23


def compute_sketches(points: np.ndarray, basis: np.ndarray | None) -> np.ndarray:
    """Project points onto ``basis`` and append the norm of the residual.

    By Cauchy-Schwarz, the dot product of two sketches is an upper bound on that of their points.
    """
    if basis is None:
        return points
    sketches = np.empty((len(points), basis.shape[1] + 1), dtype=np.float32)
    for chunk in chunk_slices(len(points), CHUNK_ROWS):
        projected = points[chunk] @ basis
        residual_sq = row_dots(points[chunk], points[chunk]) - row_dots(
            projected, projected
        )
        sketches[chunk] = np.column_stack(
            [projected, np.sqrt(np.maximum(residual_sq, 0))]
        )
    return sketches


@dataclass(frozen=True)
class Cells:
    """Cluster centers in sketch space, ordered so that nearby centers tend to be adjacent."""

    metric: Metric
    basis: np.ndarray | None
    centers: np.ndarray

    @classmethod
    def learn(cls, sample: np.ndarray, max_cells: int, metric: Metric) -> Cells:
        """Fit principal axes and up to ``max_cells`` k-means centers to a sample of candidates."""
        points = metric.points(sample)
        basis = _principal_axes(points)
        sketches = np.unique(compute_sketches(points, basis), axis=0)
        cells = cls(
            metric, basis, np.random.default_rng(0).permutation(sketches)[:max_cells]
        )
        for _ in range(_KMEANS_ITERATIONS):
            _, labels = np.unique(cells.nearest(sketches), return_inverse=True)
            sums = np.column_stack(
                [np.bincount(labels, coords) for coords in sketches.T]
            )
            cells = cls(
                metric, basis, (sums / np.bincount(labels)[:, None]).astype(np.float32)
            )
        return cls(metric, basis, _order_by_nearest_neighbor(cells.centers))

    def nearest(self, sketches: np.ndarray) -> np.ndarray:
        """Return the index of the nearest center for each sketch."""
        offsets = self._half_squares()
        chunks = chunk_slices(len(sketches), 256)
        return np.concatenate(
            [
                (sketches[chunk] @ self.centers.T - offsets).argmax(axis=1)
                for chunk in chunks
            ]
        )

    def distances(self, sketches: np.ndarray, cell_ids: np.ndarray) -> np.ndarray:
        """Return the Euclidean distance from each sketch to the center of its cell."""
        residuals = sketches - self.centers[cell_ids]
        return np.sqrt(row_dots(residuals, residuals))

    def steps(self, query_count: int) -> Iterator[slice]:
        """Chunk queries so the score matrix has about the same size for any number of cells."""
        return chunk_slices(query_count, _SCORES_PER_STEP // len(self.centers) + 1)

    def outlook(
        self, sketches: np.ndarray, cell_ids: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two cell-by-query matrices: center scores and lag (the gap to the best cell)."""
        offsets = self._half_squares()[:, None] if self.metric.cosine else 0
        shape = 2, len(self.centers[cell_ids]), len(sketches)
        scores, lag = np.empty(shape, np.result_type(self.centers, sketches))
        for chunk in self.steps(len(sketches)):
            dots = self.centers @ sketches[chunk].T
            affinity = dots - offsets
            scores[:, chunk], lag[:, chunk] = (
                dots[cell_ids],
                affinity.max(axis=0) - affinity[cell_ids],
            )
        return scores, lag

    def ceilings(
        self, scores: np.ndarray, cell_ids: np.ndarray, radius: np.ndarray
    ) -> np.ndarray:
        """Return score upper bounds for sketches within ``radius`` of each cell's center.

        The general bound is the center's score plus the radius. For cosine, all sketches have
        unit norm, so they lie in a cone around the center, which gives a tighter bound.
        """
        if not self.metric.cosine:
            return scores + radius[:, None].astype(np.float32)
        tolerance = float32_error_bound(self.centers.shape[1])
        norm = np.maximum(l2_norms_float32(self.centers[cell_ids]), 1e-20)
        cos_cone = np.clip(((1 + norm**2 - radius**2) / 2 - tolerance) / norm, -1, 1)
        cos_cone, sin_cone, norm = np.float32(
            [cos_cone, np.sqrt(1 - cos_cone**2), norm]
        )[:, :, None]
        cos_query = np.clip(scores / norm + np.float32(tolerance), -1, cos_cone)
        return (
            cos_query * cos_cone + np.sqrt((1 - cos_query) * (1 + cos_query)) * sin_cone
        )

    def _half_squares(self) -> np.ndarray:
        return (row_dots(self.centers, self.centers) / 2).astype(np.float32)


def _principal_axes(points: np.ndarray) -> np.ndarray | None:
    """Return orthonormal axes capturing nearly all the energy, or None if too many are needed."""
    eigenvalues, axes = np.linalg.eigh((points.T @ points).astype(np.float64))
    rank = (
        np.searchsorted(
            np.cumsum(eigenvalues[::-1]), _SKETCH_ENERGY * eigenvalues.sum()
        )
        + 1
    )
    return np.ascontiguousarray(axes[:, -rank:]) if 3 * rank < points.shape[1] else None


def _order_by_nearest_neighbor(centers: np.ndarray) -> np.ndarray:
    """Order centers along a greedy nearest-neighbor tour."""
    squared_norms = row_dots(centers, centers)
    tour = [0]
    for _ in range(len(centers) - 1):
        squared_norms[tour[-1]] = np.inf
        tour.append(int(np.argmin(squared_norms - 2 * (centers @ centers[tour[-1]]))))
    return centers[tour]
