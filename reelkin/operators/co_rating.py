"""Exact movie nearest neighbors by cosine similarity between sparse rating matrix columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelkin.operators.sparse_cosine import GridConfig, sparse_neighbors


def co_rated_neighbors(
    ratings: DataFrame, k: int = 20, grid: GridConfig = GridConfig()
) -> DataFrame:
    """Return ``(movie_id, rank, neighbor_id, score, shared_raters)`` for each movie's top ``k``.

    ``ratings`` must have one ``rating`` per ``(user_id, movie_id)`` pair.
    """
    entries = ratings.selectExpr(
        "movie_id AS id", "user_id AS feature", "rating AS weight"
    )
    neighbors = sparse_neighbors(entries, entries, k, grid)
    return neighbors.withColumnsRenamed({"id": "movie_id", "shared": "shared_raters"})
