"""Cell assignment copies only a small chunk of candidate vectors at a time."""

import numpy as np

from reelkin.operators.arrays import to_vectors
from reelkin.operators.search.index import _place
from tests.costs import measure_peak_bytes
from tests.test_screen_memory import random_cells


def test_cell_assignment_does_not_copy_entire_batch(monkeypatch):
    monkeypatch.setattr(
        "pyspark.sql.functions.arrow_udf", lambda func, _: lambda _: func
    )
    cells = random_cells(50, 300)
    expected_cells = np.arange(10_000) % 50
    assignments = []
    matrix = 3 * cells.centers[expected_cells]
    assign_cells = _place(cells)
    features = to_vectors(matrix)
    assert (
        measure_peak_bytes(lambda: assignments.append(assign_cells(features)))
        < matrix.nbytes / 2
    )
    np.testing.assert_array_equal(assignments[0].field("cell"), expected_cells)
    np.testing.assert_allclose(assignments[0].field("distance"), 0, atol=1e-6)
