"""Small NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelkin.functions.vectors import SCORE_SCALE


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """View a non-empty column of equal-length lists as a matrix."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split flat ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to a list column."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, or 0 for nulls."""
    return np.asarray(pc.list_value_length(lists).fill_null(0), dtype=np.int64)


def index_in(values: pa.Array | pa.ChunkedArray, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is null or missing."""
    indices = pc.index_in(values, value_set=value_set, skip_nulls=True)
    return np.asarray(indices.fill_null(-1), dtype=np.int64)


def row_dots(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute dot products along the last axis in double precision."""
    return np.einsum("...i,...i->...", x, y, dtype=np.float64)


def paired_dots(
    x: np.ndarray, x_rows: np.ndarray, y: np.ndarray, y_rows: np.ndarray
) -> np.ndarray:
    """Compute dot products of the given row pairs, in chunks that fit the CPU cache."""
    products = np.empty(len(x_rows))
    for chunk in chunk_slices(len(x_rows), 2**16 // max(1, x.shape[1]) + 1):
        products[chunk] = row_dots(x[x_rows[chunk]], y[y_rows[chunk]])
    return products


def l2_norms_float32(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms at float32 precision, matching ``functions.vectors.l2_norm``."""
    return np.sqrt(row_dots(vectors, vectors)).astype(np.float32).astype(np.float64)


def to_scaled_scores(scores: np.ndarray) -> np.ndarray:
    """Convert scores to fixed-point integers, rounding as Spark's ``round`` does.

    Ties round away from zero. Each score is compared with the double nearest to the decimal
    midpoint, because scaling it first could push it across that boundary.
    """
    magnitudes = np.abs(scores)
    floored = np.floor(magnitudes * SCORE_SCALE)
    rounded = floored + (magnitudes >= (floored + 0.5) / SCORE_SCALE)
    return np.copysign(rounded, scores).astype(np.int64)


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_run_start = np.ones(len(keys), dtype=bool)
    is_run_start[1:] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_run_start)


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based offset within its run of equal keys."""
    starts = run_starts(keys)
    return np.arange(len(keys)) - np.repeat(starts, np.diff(starts, append=len(keys)))


def run_slices(keys: np.ndarray) -> Iterator[slice]:
    """Yield one slice per run of equal keys."""
    return (
        slice(start, stop) for start, stop in pairwise([*run_starts(keys), len(keys)])
    )


def accumulate_runs(
    sums: np.ndarray, row_indices: np.ndarray, vectors: np.ndarray
) -> None:
    """Scatter-add ``vectors`` into ``sums`` in place. ``row_indices`` must be sorted ascending."""
    starts = run_starts(row_indices)
    sums[row_indices[starts]] += np.add.reduceat(vectors, starts, dtype=np.float64)


def chunk_slices(length: int, chunk_size: int) -> Iterator[slice]:
    """Split ``range(length)`` into slices of at most ``chunk_size`` elements."""
    return (
        slice(start, min(start + chunk_size, length))
        for start in range(0, length, chunk_size)
    )


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for all pairs."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )
