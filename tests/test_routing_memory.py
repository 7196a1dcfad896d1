"""Peak memory for query routing does not scale with the number of index cells."""

import numpy as np

from reelkin.operators.search.index import CellMetadata
from tests.costs import measure_peak_bytes
from tests.test_screen_memory import random_cells


def test_routing_peak_memory_does_not_scale_with_cell_count():
    def measure_memory(num_cells):
        cells = random_cells(num_cells)
        shard_ids = np.arange(num_cells) % 10
        routes = []
        metadata = CellMetadata(
            cells,
            np.ones(num_cells),
            shard_ids,
            shard_ids,
            np.ones(num_cells, dtype=np.int64),
        )
        queries = cells.centers[np.arange(1024) % 200]

        def route_queries():
            routes.append(metadata.home_shards(queries))
            routes.append(metadata.promising_shards(queries, np.zeros(1024), np.inf))

        peak_bytes = measure_peak_bytes(route_queries)
        assert list(routes[0]) == [query_id % 10 for query_id in range(1024)]
        assert routes[1].to_pylist() == [list(range(10))] * 1024
        return peak_bytes

    assert measure_memory(2000) < 1.5 * measure_memory(200)
