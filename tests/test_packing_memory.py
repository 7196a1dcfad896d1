"""Serializing a batch copies the rows of only one parcel at a time."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from reelkin.operators.arrays import to_matrix, to_vectors
from reelkin.operators.parcels import to_parcels, deserialize_parcels


def test_serialization_avoids_sorted_copy_of_batch():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(10_000, 300))
    ids = rng.permutation(10_000)
    routing_columns = {"tiles": to_vectors(ids[:, None] % 5), "part": ids % 2}
    batch = pa.record_batch(
        routing_columns | {"id": ids, "features": to_vectors(matrix[ids])}
    )
    serialize = to_parcels(
        SimpleNamespace(columns=batch.column_names, mapInArrow=lambda func, _: func)
    )
    baseline_bytes = pa.total_allocated_bytes()
    allocated_bytes = []
    output_ids = []
    for parcel in serialize([batch]):
        allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
        (rows,) = deserialize_parcels([parcel])
        row_ids = np.array(rows["id"])
        assert {*zip(row_ids % 2, row_ids % 5)} == {
            (parcel["part"][0].as_py(), parcel["tile"][0].as_py())
        }
        np.testing.assert_array_equal(to_matrix(rows["features"]), matrix[row_ids])
        output_ids.extend(row_ids)
    assert output_ids == sorted(
        ids, key=lambda row_id: (row_id % 2, row_id % 5, row_id)
    )
    assert max(allocated_bytes) < matrix.nbytes / 2
