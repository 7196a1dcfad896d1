"""Vectors are losslessly compressed when shuffled to their tiles."""

import numpy as np
import pyarrow as pa

from reelkin.operators import parcels
from reelkin.operators.arrays import to_matrix, to_vectors
from reelkin.operators.search import top_matches
from tests.costs import measure_shuffle_bytes
from tests.tables import to_sorted_tuples
from tests.test_costs import to_vector_set


def make_quantized_vectors(count):
    return np.random.default_rng(count).integers(-100, 100, (count, 300)) / 64


def test_search_compresses_shuffled_vectors(spark):
    matrix, actual = make_quantized_vectors(2000), []
    vectors = to_vector_set(spark, matrix)

    def run_search():
        actual.extend(
            to_sorted_tuples(
                top_matches(vectors, vectors, 1).select("id", "matches.neighbor_id")
            )
        )

    assert measure_shuffle_bytes(spark, run_search) < matrix.nbytes / 2
    assert actual == [(vector_id, [vector_id]) for vector_id in range(2000)]


def test_variable_size_parcels_unpack_into_fixed_size_batches():
    matrix = np.random.default_rng(0).normal(size=(10_000, 3))
    table = pa.table({"id": np.arange(10_000), "features": to_vectors(matrix)})
    serialized = [
        parcels.serialize_parcel(chunk)
        for chunk in (table[:7], table[7:9000], table[9000:])
    ]
    batches = list(parcels.unpack_batches([pa.record_batch({"parcel": serialized})]))
    assert [len(batch) for batch in batches] == [4096, 4096, 1808]
    np.testing.assert_array_equal(
        to_matrix(pa.Table.from_batches(batches)["features"]), matrix
    )
