"""Nearest-neighbor lists for videos and tags, built on vector search."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.entries import encode_matches
from reelkin.functions.vectors import SCORE_SCALE, is_nonzero
from reelkin.operators.arrays import to_scaled_scores
from reelkin.operators.embedding import TagEmbedder
from reelkin.operators.pairs import TileVectors, map_neighbors
from reelkin.operators.ranking import explode_ranked
from reelkin.operators.search import VectorSet, nearest_others, top_matches
from reelkin.operators.search.matching import top_k_matches
from reelkin.workspace import run_concurrently

NEIGHBOR_COUNT = 20
# The legacy list format stores ids without scores and has one extra entry.
BARE_NEIGHBOR_COUNT = 21


def tagged_vectors(videos: DataFrame, embedder: TagEmbedder) -> VectorSet:
    """Return each video's mean tag vector, excluding zero vectors."""
    embedded = embedder.embed(videos.select("id", "tags")).filter(
        is_nonzero("features")
    )
    return VectorSet.of(embedded.select("id", "tags", "features"))


def catalog_vectors(catalog: DataFrame, vectors: DataFrame, *columns: str) -> VectorSet:
    """Return the vectors of videos in the catalog, joined with the given catalog ``columns``."""
    return VectorSet.of(vectors.join(catalog.select("id", *columns), "id"))


def attach_neighbors(
    catalog: DataFrame, neighbor_lists: DataFrame, with_scores: bool = True
) -> DataFrame:
    """Add each video's neighbor list to its catalog row as ``sim``, dropping videos without one.

    Entries are formatted as ``<id>-<score>``, or as plain ids if ``with_scores`` is false.
    """
    sim = encode_matches("matches") if with_scores else F.col("matches.neighbor_id")
    return catalog.join(neighbor_lists.select("id", sim.alias("sim")), "id")


def compute_changed_lists(
    stored_lists: DataFrame, old: VectorSet, new: VectorSet, k: int
) -> DataFrame:
    """Return the ``(id, matches)`` lists created or changed by adding ``new`` vectors to ``old``.

    ``stored_lists`` holds the neighbors among the old vectors, so those pairs are not rescored.
    """
    candidates = top_matches(old, new, k).join(
        stored_lists.toDF("id", "earlier"), "id", "left"
    )
    merged = top_k_matches(
        F.array_union(F.coalesce("earlier", F.array()), "matches"), k
    )
    changed_lists = candidates.withColumn("matches", merged).filter(
        "NOT matches <=> earlier"
    )
    new_lists = top_matches(new, old.union(new), k, exclude_self=True)
    return changed_lists.drop("earlier").unionByName(new_lists)


def suggest_missing_tags(
    catalog: DataFrame, tag_vectors: DataFrame, k: int = 5
) -> DataFrame:
    """Return the ``k`` tags nearest each video's mean tag vector, excluding its existing tags."""
    nonzero_vectors = tag_vectors.filter(is_nonzero("features")).withColumnRenamed(
        "tag", "id"
    )
    videos, tags = run_concurrently(
        catalog.sparkSession,
        lambda: tagged_vectors(catalog, TagEmbedder(tag_vectors)),
        lambda: VectorSet.of(nonzero_vectors),
    )
    existing_tags = videos.rows.select("id", F.explode("tags").alias("group"))
    suggestions = top_matches(videos, tags, k, exclusions=existing_tags)
    return explode_ranked(suggestions).withColumnRenamed("neighbor_id", "tag")


def diversify(
    vectors: VectorSet, k: int = 5, max_candidates: int = NEIGHBOR_COUNT
) -> DataFrame:
    """Select ``k`` diverse neighbors per vector by maximal marginal relevance (MMR).

    Candidates are the ``max_candidates`` nearest neighbors. Each step selects the one maximizing
    twice its score minus its highest similarity to an already selected neighbor. Returns
    ``(id, rank, neighbor_id, score)``, ranked in selection order.
    """
    pool_size = min(max_candidates, vectors.count - 1)

    def rerank(
        candidates: pa.Table, neighbors: TileVectors
    ) -> Iterator[pa.RecordBatch]:
        candidates = candidates.sort_by(
            [("id", "ascending"), ("neighbor_id", "ascending")]
        )
        relevance = np.rint(np.asarray(candidates["score"]) * SCORE_SCALE).reshape(
            -1, pool_size
        )
        vector_indices = neighbors.places(candidates["neighbor_id"])
        for rank, row_indices in enumerate(
            islice(_greedy_mmr_select(relevance, vector_indices, neighbors), k), 1
        ):
            ranks = pa.array(np.full(len(row_indices), rank, dtype=np.int32))
            yield from candidates.take(row_indices).add_column(
                1, "rank", ranks
            ).to_batches()

    schema = (
        f"id {vectors.id_type}, rank int, neighbor_id {vectors.id_type}, score double"
    )
    return map_neighbors(
        rerank, schema, nearest_others(vectors, max_candidates), vectors, max_candidates
    )


def _greedy_mmr_select(
    relevance: np.ndarray, vector_indices: np.ndarray, vectors: TileVectors
) -> Iterator[np.ndarray]:
    """Yield the next selected row index of every pool. Pools are sorted by id to break ties."""
    pool_count, pool_size = relevance.shape
    weighted_relevance = 2 * relevance.ravel()
    redundancy = None
    for _ in range(pool_size):
        mmr_scores = (
            weighted_relevance
            if redundancy is None
            else weighted_relevance - redundancy
        )
        row_indices = np.arange(pool_count) * pool_size + mmr_scores.reshape(
            pool_count, pool_size
        ).argmax(axis=1)
        yield row_indices
        weighted_relevance[row_indices] = -np.inf
        selected_indices = np.repeat(vector_indices[row_indices], pool_size)
        norms = vectors.norms[vector_indices] * vectors.norms[selected_indices]
        similarity = to_scaled_scores(
            vectors.dots(vector_indices, vectors, selected_indices) / norms
        )
        redundancy = (
            similarity if redundancy is None else np.maximum(redundancy, similarity)
        )
