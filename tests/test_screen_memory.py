"""Peak memory for searching a shard does not scale with the rest of the index."""

from collections import deque

import numpy as np
import pyarrow as pa

from reelkin.operators.arrays import to_vectors
from reelkin.operators.search import ROUNDED_COSINE
from reelkin.operators.search.kernel import CandidateScreener, Shard
from reelkin.operators.search.space import Cells, directions
from tests.costs import measure_peak_bytes


def random_cells(count, dim=16):
    centroids = directions(np.random.default_rng(0).normal(size=(count, dim)))
    return Cells(ROUNDED_COSINE, None, centroids)


def test_screening_does_not_retain_cell_scores_for_other_shards():
    matrix = np.random.default_rng(1).normal(size=(4096, 16))
    ids = np.arange(4096)
    table = pa.table({"id": ids, "cell": ids % 20, "features": to_vectors(matrix)})

    def measure_memory(num_cells):
        shard = Shard(table, ROUNDED_COSINE, random_cells(num_cells))
        screener = CandidateScreener(shard, matrix, np.full(4096, 0.9))
        return measure_peak_bytes(lambda: deque(screener.contenders(np.inf), maxlen=0))

    assert measure_memory(2000) < 1.5 * measure_memory(200)
