"""Excess duplicate vectors are dropped without shuffling vector data."""

import numpy as np

from reelkin.operators.search.matching import _drop_excess_duplicates
from tests.costs import measure_shuffle_bytes
from tests.test_costs import to_vector_set


def retained_ids(vectors, max_per_group):
    retained_df = _drop_excess_duplicates(vectors, max_per_group).rows
    return sorted(row.id for row in retained_df.select("id").collect())


def test_duplicates_are_ranked_without_shuffling_vectors(spark):
    matrix = np.random.default_rng(0).normal(size=(1000, 300))
    actual_ids = []
    matrix[900:], matrix[:3] = matrix[900], matrix[0]
    vectors = to_vector_set(spark, matrix)
    assert (
        measure_shuffle_bytes(
            spark, lambda: actual_ids.extend(retained_ids(vectors, 3))
        )
        < matrix.nbytes / 10
    )
    assert actual_ids == list(range(903))
    assert retained_ids(vectors, 100) == list(range(1000))


def test_drops_excess_duplicates_above_broadcast_threshold(spark, salted_joins):
    assert retained_ids(to_vector_set(spark, np.tile(np.eye(4), (20, 1))), 3) == list(
        range(12)
    )
