"""The close-pair search loads only vectors that could have a match."""

import numpy as np
import pytest

from reelkin.operators.search import ROUNDED_COSINE, Sizing, close_pairs
from reelkin.operators.search.index import CellMetadata, CandidateIndex
from reelkin.operators.search.space import Cells, directions
from tests.costs import measure_peak_bytes
from tests.tables import to_sorted_tuples
from tests.test_costs import to_vector_set

WIDTH = 300
MULTI_SHARD_SIZING = Sizing(tile_values=800 * WIDTH)


def make_vectors_with_duplicates(count):
    """Generate vectors near a 24-dimensional subspace.

    Includes ``count`` exact duplicates and ``count`` near duplicates whose cosine
    similarities to their originals fall on either side of 0.95.
    """
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3000, 24))
    near_duplicates = points[count : 2 * count] + 0.3 * rng.normal(size=(count, 24))
    matrix = np.vstack([points, near_duplicates]) @ rng.normal(size=(24, WIDTH))
    matrix += 0.5 * rng.normal(size=matrix.shape)
    return np.vstack([matrix, matrix[:count]]).astype(np.float32).astype(np.float64)


def reference_pairs(matrix):
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True).astype(
        np.float32
    )
    scores = np.triu(normalized @ normalized.T, 1).round(4)
    return [(a, b, scores[a, b]) for a, b in np.argwhere(scores >= 0.95).tolist()]


@pytest.fixture
def loaded(monkeypatch):
    """Record how many full-dimensional vectors each scan loads into its tasks."""
    counts, original_scan = [], CandidateIndex.scan

    def scan_spy(index, *args):
        counts.append(index.rows.filter(f"size(features) = {WIDTH}").count())
        return original_scan(index, *args)

    monkeypatch.setattr(CandidateIndex, "scan", scan_spy)
    return counts


@pytest.mark.parametrize("copies", [0, 100])
def test_exact_search_does_not_load_isolated_vectors(spark, loaded, copies):
    matrix = make_vectors_with_duplicates(copies)
    pairs_df = close_pairs(
        to_vector_set(spark, matrix), 0.95, sizing=MULTI_SHARD_SIZING
    )
    assert sorted(to_sorted_tuples(pairs_df)) == reference_pairs(matrix)
    assert max(loaded) <= 2 * copies


def test_approximate_search_limits_loaded_vectors_and_finds_all_exact_duplicates(
    spark, loaded
):
    matrix = make_vectors_with_duplicates(500)
    actual = set(
        to_sorted_tuples(
            close_pairs(
                to_vector_set(spark, matrix),
                0.95,
                recall=0.9,
                sizing=MULTI_SHARD_SIZING,
            )
        )
    )
    ground_truth = set(reference_pairs(matrix))
    assert {pair for pair in ground_truth if pair[2] == 1} <= actual <= ground_truth
    assert 0.9 * len(ground_truth) <= len(actual) < len(ground_truth)
    assert max(loaded) <= 1000


def test_lags_peak_memory_does_not_scale_with_cell_count():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1024, 8)).astype(np.float32)

    def measure_memory(num_cells):
        cells = Cells(ROUNDED_COSINE, None, directions(rng.normal(size=(num_cells, 8))))
        metadata = CellMetadata(cells, *np.zeros((4, num_cells)))
        cell_ids = rng.integers(num_cells, size=1024)
        expected = metadata.outlook(vectors)[1][cell_ids, np.arange(1024)]
        np.testing.assert_allclose(
            metadata.lags(vectors, cell_ids), expected, atol=1e-6
        )
        return measure_peak_bytes(lambda: metadata.lags(vectors, cell_ids))

    assert measure_memory(2000) < 1.2 * measure_memory(200)
