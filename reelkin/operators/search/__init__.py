"""Distributed dense vector search: top-k matches, similar pairs and score spread.

Candidates are clustered into cells, and the cells are packed into shards of bounded size.
A query is routed to its nearest shard first, and then only to shards whose score upper bound could
still improve its results. High-dimensional queries identify those shards using a low-dimensional
sketch. Tasks emit only the selected matches; the full set of pairs is never shuffled.

Terms used throughout the package:

cell
    The candidates nearest to one cluster centroid.
shard
    A partition of candidates from adjacent cells, sized to fit in one task's memory.
tile
    One task's work: a shard and a subset of its queries. A shard has one tile per replica (lane).
floor
    A known lower bound on a query's result scores. Candidates that cannot meet it are pruned.
lag
    The gap between a query's affinity to its best centroid and to a given cell's centroid.
reach
    The maximum lag (``max_lag``) at which a cell is still probed. Infinite for an exact search.
"""

from reelkin.operators.search.matching import (
    close_pairs,
    matcher,
    nearest_others,
    neighborhoods,
    top_matches,
)
from reelkin.operators.search.space import COSINE, DOT, ROUNDED_COSINE, Metric
from reelkin.operators.search.vector_set import DEFAULT_SIZING, Sizing, VectorSet

__all__ = [
    "COSINE",
    "DEFAULT_SIZING",
    "DOT",
    "ROUNDED_COSINE",
    "Metric",
    "Sizing",
    "VectorSet",
    "close_pairs",
    "matcher",
    "nearest_others",
    "neighborhoods",
    "top_matches",
]
