"""Per-task search kernels that process one tile of queries and candidates.

Pairs are screened with float32 matrix products and an error margin. The few that pass are rescored
individually in float64, so a pair gets the same score in any tile and either direction.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelkin.operators.arrays import (
    chunk_slices,
    l2_norms_float32,
    paired_dots,
    index_in,
    run_offsets,
    run_slices,
    to_lists,
    to_matrix,
)
from reelkin.operators.search.space import (
    CHUNK_ROWS,
    Cells,
    Metric,
    directions,
    float32_error_bound,
    compute_sketches,
)

_PRODUCT_ROWS = 256
_POINT_ROWS = 1024
# Screening full vectors pays off once more than one pair in this many passes the sketch filter.
_REFINE_RATIO = 64

# Query row indices, their dot products with a segment, and a mask of the pairs that pass.
_ScreenResult = tuple[np.ndarray, np.ndarray, np.ndarray]


class Shard:
    """A tile's candidates sorted by id, so that ties can be broken by lowest position.

    For screening they are also ordered by cell and descending distance to the centroid, then split
    into segments. A segment's radius bounds its scores. The vector matrix is not reordered.
    """

    def __init__(
        self, candidates: pa.Table, metric: Metric, cells: Cells | None
    ) -> None:
        self._row = np.asarray(pc.sort_indices(candidates["id"]), dtype=np.int64)
        self.table = candidates.drop_columns("features").take(self._row)
        self.ids = self.table["id"].combine_chunks()
        self.metric = metric
        self._vectors = to_matrix(candidates["features"])
        self._divisors = metric.divisors(self._vectors)[self._row]
        chunks = list(chunk_slices(len(self.ids), _POINT_ROWS))
        if cells is None:
            total = sum(
                self.points(chunk).sum(axis=0, keepdims=True) for chunk in chunks
            )
            cells = Cells(metric, None, total / len(self.ids))
        self.cells = cells

        cell = np.asarray(self.table["cell"])
        norms, distances = np.empty((2, len(cell)))
        sketches = np.empty((len(cell), cells.centers.shape[1]), dtype=np.float32)
        for chunk in chunks:
            points = self.points(chunk)
            norms[chunk], sketches[chunk] = l2_norms_float32(points), compute_sketches(
                points, cells.basis
            )
            distances[chunk] = cells.distances(sketches[chunk], cell[chunk])
        self.slack = float32_error_bound(self._vectors.shape[1]) * norms.max()
        self.lineup = np.lexsort((-distances, cell))
        for dims in chunk_slices(sketches.shape[1], 32):
            sketches[:, dims] = sketches[self.lineup, dims]
        self.sketches = sketches
        is_segment_start = (
            run_offsets(cell[self.lineup]) % max(512, 16 * sketches.shape[1]) == 0
        )
        self.segments = list(run_slices(np.cumsum(is_segment_start)))
        self.segment_cell = cell[self.lineup[is_segment_start]]
        self.segment_radius = distances[self.lineup[is_segment_start]]

    def points(self, positions: np.ndarray | slice) -> np.ndarray:
        """Return the candidate vectors at ``positions`` in float32, normalized for the metric."""
        vectors = self._vectors[self._row[positions]]
        divisors = self._divisors[positions, None]
        return np.divide(vectors, np.where(divisors > 0, divisors, 1), dtype=np.float32)

    def scores(
        self, vectors: np.ndarray, rows: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Compute the exact score of each (query row, candidate position) pair."""
        products = paired_dots(vectors, rows, self._vectors, self._row[positions])
        divisors = self.metric.divisors(vectors)[rows] * self._divisors[positions]
        return self.metric.finish(products / divisors)


class CandidateScreener:
    """Finds the candidates in a shard whose score may meet each query's lower bound, ``floor``.

    The caller may raise ``floor`` in place between iterations. If ``depth`` is given and too many
    pairs pass, the floor is also raised here, based on the segment's ``depth``-th highest score.
    """

    def __init__(
        self,
        shard: Shard,
        vectors: np.ndarray,
        floor: np.ndarray,
        depth: np.ndarray | None = None,
    ) -> None:
        self._shard = shard
        self._floor = floor
        self._depth = depth
        norms = l2_norms_float32(vectors)
        self._scale = np.where(shard.metric.cosine | (norms == 0), 1.0, norms)
        self._slack = shard.slack * (norms > 0)
        self._points = directions(vectors)
        self._sketches = compute_sketches(self._points, shard.cells.basis)

    def contenders(
        self, max_lag: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the query rows, candidate positions and score upper bounds of the pairs that pass.

        Each query probes its best segment first. Once it has a floor, it skips cells whose lag
        exceeds ``max_lag``. Approximate top-k search also skips cells that could only tie.
        """
        shard = self._shard
        scores, lag = shard.cells.outlook(self._sketches, shard.segment_cell)
        upper_bounds = shard.cells.ceilings(
            scores, shard.segment_cell, shard.segment_radius
        )
        best_segment = lag.argmin(axis=0)
        min_gain = 0.0 if self._depth is None else shard.metric.least_gain(max_lag)
        for is_first_pass, (i, segment) in product(
            (True, False), enumerate(shard.segments)
        ):
            may_match = (
                upper_bounds[i] >= self._bar(slice(None)) + min_gain / self._scale
            )
            in_range = is_first_pass | (lag[i] <= max_lag) | (self._floor == -np.inf)
            for batch_rows in _iter_row_batches(
                may_match & in_range & ((best_segment == i) == is_first_pass)
            ):
                rows, products, passed = self._visit(batch_rows, segment)
                row_idx, col_idx = np.divmod(np.flatnonzero(passed), passed.shape[1])
                query_rows = rows[row_idx]
                pair_bounds = (
                    products[row_idx, col_idx] + self._slack[query_rows]
                ) * self._scale[query_rows]
                yield query_rows, shard.lineup[segment][col_idx], pair_bounds

    def _visit(self, rows: np.ndarray, segment: slice) -> _ScreenResult:
        """Screen a segment using sketches, then using full vectors if too few pairs are pruned."""
        shard = self._shard
        rows, products, passed = self._sift(
            rows, self._sketches[rows] @ shard.sketches[segment].T
        )
        if shard.cells.basis is not None:
            if np.count_nonzero(passed) * _REFINE_RATIO <= passed.size:
                return rows, products, passed
            points = shard.points(shard.lineup[segment])
            rows, products, passed = self._sift(rows, self._points[rows] @ points.T)
        if (
            self._depth is not None
            and np.count_nonzero(passed) > 2 * self._depth[rows].sum()
        ):
            product_bound = (
                _nth_largest(products, self._depth[rows]) - self._slack[rows]
            )
            new_floor = product_bound * self._scale[rows] - shard.metric.half_step
            self._floor[rows] = np.maximum(self._floor[rows], new_floor)
            passed = products >= self._bar(rows)[:, None]
        return rows, products, passed

    def _sift(self, rows: np.ndarray, products: np.ndarray) -> _ScreenResult:
        """Drop rows with no product meeting the threshold, and flag the passing pairs."""
        thresholds = self._bar(rows)
        active_idx = np.flatnonzero(products.max(axis=1) >= thresholds)
        products = products[active_idx]
        return rows[active_idx], products, products >= thresholds[active_idx, None]

    def _bar(self, rows: np.ndarray | slice) -> np.ndarray:
        """Return the minimum float32 dot product whose exact score could meet the floor."""
        min_product = (self._floor[rows] - self._shard.metric.half_step) / self._scale[
            rows
        ]
        return (min_product - self._slack[rows]).astype(np.float32)


class Exclusions:
    """The candidate groups to exclude from the results of each query in a tile."""

    def __init__(
        self, query_ids: pa.Array, groups: pa.ChunkedArray, pairs: pa.Table
    ) -> None:
        unique_groups = pc.unique(groups).drop_null()
        self._stride = len(unique_groups) + 1
        self._group = index_in(groups, unique_groups) % self._stride
        row = index_in(pairs["id"], query_ids)
        group = index_in(pairs["group"], unique_groups)
        codes = np.sort((row * self._stride + group)[(row >= 0) & (group >= 0)])
        sizes = np.bincount(self._group)[codes % self._stride]
        self.counts = np.bincount(codes // self._stride, sizes, len(query_ids)).astype(
            np.int64
        )
        self._codes = np.append(codes, np.iinfo(np.int64).max)

    def allow(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the pairs that are not excluded."""
        codes = rows * self._stride + self._group[positions]
        return self._codes[np.searchsorted(self._codes, codes)] != codes


class TopKAccumulator:
    """Tracks the running top-k for a chunk of queries. Pairs are buffered and scored in batches."""

    def __init__(
        self, shard: Shard, vectors: np.ndarray, wanted: np.ndarray, floor: np.ndarray
    ):
        self._shard = shard
        self._vectors = vectors
        self._wanted = wanted
        self.floor = floor.copy()
        self.rows = self.positions = np.empty(0, dtype=np.int64)
        self.scores = np.empty(0)
        self._last_score = np.full(len(vectors), -np.inf)
        self._last_position = np.zeros(len(vectors), dtype=np.int64)
        self._offers: list[tuple[np.ndarray, np.ndarray]] = []
        self._room = 2 * wanted.sum()

    def offer(
        self, rows: np.ndarray, positions: np.ndarray, upper_bounds: np.ndarray
    ) -> None:
        """Buffer the pairs that could outscore the current k-th match or win a tie-break."""
        may_improve = (
            upper_bounds > self._last_score[rows] + self._shard.metric.half_step
        )
        eligible = may_improve | (positions < self._last_position[rows])
        self._offers.append((rows[eligible], positions[eligible]))
        self._room -= np.count_nonzero(eligible)
        if self._room < 0:
            self.settle()

    def settle(self) -> None:
        """Score the buffered pairs, keep the top k per query and raise the floors."""
        if not self._offers:
            return
        rows, positions = map(np.concatenate, zip(*self._offers))
        scores = np.append(
            self.scores, self._shard.scores(self._vectors, rows, positions)
        )
        rows = np.append(self.rows, rows)
        positions = np.append(self.positions, positions)
        meets_floor = scores >= self.floor[rows]
        rows = rows[meets_floor]
        positions = positions[meets_floor]
        scores = scores[meets_floor]
        order = np.lexsort((positions, -scores, rows.astype(np.uint16)))
        remaining_slots = self._wanted[rows[order]] - 1 - run_offsets(rows[order])
        top_idx = order[remaining_slots >= 0]
        kth_idx = order[remaining_slots == 0]
        self.rows, self.positions, self.scores = (
            rows[top_idx],
            positions[top_idx],
            scores[top_idx],
        )
        self._last_score[rows[kth_idx]] = scores[kth_idx]
        self._last_position[rows[kth_idx]] = positions[kth_idx]
        np.maximum(self.floor, self._last_score, out=self.floor)
        self._offers, self._room = [], 2 * self._wanted.sum()


def top_k_in_tile(
    queries: pa.Table, shard: Shard, excluded: pa.Table | None, max_lag: float
) -> Iterator[pa.RecordBatch]:
    """Yield ``(id, wanted, matches)`` for the queries with at least one match in the shard."""
    ids = queries["id"].combine_chunks()
    vectors = to_matrix(queries["features"])
    requested_k = np.asarray(queries["wanted"])
    floor = np.asarray(queries["floor"])
    k = np.minimum(requested_k, len(shard.ids)).astype(np.int64)
    exclusions = (
        None if excluded is None else Exclusions(ids, shard.table["group"], excluded)
    )
    depth = k + (exclusions.counts if exclusions else 0)

    # A chunk holds CHUNK_ROWS queries, or fewer if k is very large.
    for chunk in run_slices(np.cumsum(k // 512 + 1) // CHUNK_ROWS):
        top_k = TopKAccumulator(shard, vectors[chunk], k[chunk], floor[chunk])
        screener = CandidateScreener(shard, vectors[chunk], top_k.floor, depth[chunk])
        for rows, positions, upper_bounds in screener.contenders(max_lag):
            allowed = (
                exclusions.allow(rows + chunk.start, positions)
                if exclusions
                else slice(None)
            )
            top_k.offer(rows[allowed], positions[allowed], upper_bounds[allowed])
        top_k.settle()
        matches = pa.StructArray.from_arrays(
            [shard.ids.take(top_k.positions), top_k.scores], ["neighbor_id", "score"]
        )
        match_counts = np.bincount(top_k.rows, minlength=chunk.stop - chunk.start)
        columns = {
            "id": ids[chunk],
            "wanted": requested_k[chunk],
            "matches": to_lists(matches, match_counts),
        }
        yield pa.record_batch(columns).filter(match_counts > 0)


def pairs_in_tile(
    queries: pa.Table, shard: Shard, threshold: float, max_lag: float
) -> Iterator[pa.RecordBatch]:
    """Yield ``(id, neighbor_id, score)`` for pairs that meet ``threshold``, lower id first."""
    ids = queries["id"].combine_chunks()
    vectors = to_matrix(queries["features"])
    for rows, positions in _ordered_candidate_pairs(
        ids, vectors, shard, threshold, max_lag
    ):
        unique_rows, inverse_idx = np.unique(rows, return_inverse=True)
        scores = shard.scores(vectors[unique_rows], inverse_idx, positions)
        columns = [ids.take(rows), shard.ids.take(positions), scores]
        batch = pa.record_batch(columns, ["id", "neighbor_id", "score"])
        yield batch.filter(scores >= threshold)


def pair_endpoints_in_tile(
    queries: pa.Table, shard: Shard, threshold: float, max_lag: float
) -> Iterator[pa.RecordBatch]:
    """Yield ``(id, goal)`` for both endpoints of the pairs that may meet ``threshold``.

    ``goal`` is the target shard id for queries and null for candidates.
    """
    ids = queries["id"].combine_chunks()
    vectors = to_matrix(queries["features"])
    query_mask = np.zeros(len(ids), dtype=bool)
    candidate_mask = np.zeros(len(shard.ids), dtype=bool)
    for rows, positions in _ordered_candidate_pairs(
        ids, vectors, shard, threshold, max_lag
    ):
        query_mask[rows] = candidate_mask[positions] = True
    query_ids = ids.filter(query_mask)
    candidate_ids = shard.ids.filter(candidate_mask)
    shard_id = shard.table["goal"][0]
    yield pa.record_batch(
        {"id": query_ids, "goal": pa.repeat(shard_id, len(query_ids))}
    )
    yield pa.record_batch(
        {"id": candidate_ids, "goal": pa.nulls(len(candidate_ids), shard_id.type)}
    )


def _ordered_candidate_pairs(
    ids: pa.Array, vectors: np.ndarray, shard: Shard, threshold: float, max_lag: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query rows and candidate positions that pass screening, where the query id is lower."""
    id_ranks = np.asarray(
        pc.rank(pa.concat_arrays([ids, shard.ids]), tiebreaker="dense")
    )
    for chunk in chunk_slices(len(ids), CHUNK_ROWS):
        floor = np.full(chunk.stop - chunk.start, threshold, dtype=np.float64)
        for rows, positions, _ in CandidateScreener(
            shard, vectors[chunk], floor
        ).contenders(max_lag):
            is_ascending = id_ranks[rows + chunk.start] < id_ranks[positions + len(ids)]
            if is_ascending.any():
                yield rows[is_ascending] + chunk.start, positions[is_ascending]


def _iter_row_batches(mask: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the row indices selected by ``mask``, in batches whose products fit in CPU cache."""
    rows = np.flatnonzero(mask)
    return (rows[chunk] for chunk in chunk_slices(len(rows), _PRODUCT_ROWS))


def _nth_largest(values: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Return each row's ``n``-th largest value, or ``-inf`` if it has fewer than ``n`` values."""
    sorted_idx = values.shape[1] - n
    nth = np.sort(values, axis=1)[np.arange(len(values)), np.maximum(sorted_idx, 0)]
    return np.where(sorted_idx >= 0, nth, -np.inf)
