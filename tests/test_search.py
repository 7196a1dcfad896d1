"""Vector search matches brute-force results regardless of partitioning."""

import math
import operator

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelkin.operators.search import (
    COSINE,
    DOT,
    ROUNDED_COSINE,
    Sizing,
    VectorSet,
    close_pairs,
    nearest_others,
    top_matches,
)
from reelkin.operators.search.index import CandidateIndex
from reelkin.operators.search.kernel import Shard, top_k_in_tile
from reelkin.operators.search.space import Cells, compute_sketches
from reelkin.queries.data_folder import DataFolder
from tests import brute_force

SIZINGS = {
    "one tile": Sizing(),
    "one shard of cells": Sizing(direct_work=0),
    "many shards": Sizing(tile_values=40 * 128, direct_work=0, untrimmed_pairs=0),
}
SCORERS = {
    ROUNDED_COSINE: brute_force.rounded_cosine,
    COSINE: brute_force.cosine,
    DOT: brute_force.dot,
}
parametrize_sizing = pytest.mark.parametrize("sizing", SIZINGS.values(), ids=SIZINGS)


def make_clustered_vectors(count, dim=40, clusters=6, seed=0):
    """Generate clusters near a low-dimensional subspace, quantized so dot products are exact."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(clusters, 8))
    latent = centroids[rng.integers(clusters, size=count)] + 0.4 * rng.normal(
        size=(count, 8)
    )
    noise = 0.1 * rng.normal(size=(count, dim))
    return np.rint(16 * (latent @ rng.normal(size=(8, dim)) + noise)) / 16


def make_vectors_with_duplicates(count):
    """Generate vectors, one third identical, with IDs varying in case, whitespace and script."""
    matrix = make_clustered_vectors(count)
    matrix[::3] = matrix[0]
    prefixes = ["v", "V", " v", "é", "\U0001f3ac", "～", ""]
    return {f"{prefixes[i % 7]}{i}": vector for i, vector in enumerate(matrix)}


def to_arrow_table(vectors, **columns):
    features = pa.array(
        [list(vector) for vector in vectors.values()], pa.list_(pa.float32())
    )
    return pa.table({"id": list(vectors), "features": features, **columns})


def to_vector_set(spark, vectors, **columns):
    return VectorSet.of(spark.createDataFrame(to_arrow_table(vectors, **columns)))


def to_neighbor_lists(rows):
    return {
        row["id"]: [(m["neighbor_id"], m["score"]) for m in row["matches"]]
        for row in rows
    }


@parametrize_sizing
@pytest.mark.parametrize("metric", SCORERS, ids=["rounded cosine", "cosine", "dot"])
def test_nearest_neighbors_match_brute_force(spark, metric, sizing):
    vectors = make_vectors_with_duplicates(150)
    actual = nearest_others(
        to_vector_set(spark, vectors), 7, metric, sizing=sizing
    ).collect()
    expected = brute_force.top_k_lists(
        vectors, vectors, 7, SCORERS[metric], operator.ne
    )
    assert to_neighbor_lists(actual) == expected


@parametrize_sizing
def test_top_matches_respects_per_query_k_and_exclusions(spark, sizing):
    candidates = make_vectors_with_duplicates(120)
    queries = dict(enumerate(make_clustered_vectors(30, seed=1)))
    queries[0], queries[1] = np.zeros(40), candidates["v0"]
    k_by_query = {query_id: [1, 3, 9, 50][query_id % 4] for query_id in queries}
    excluded = {(1, candidate_id) for candidate_id in list(candidates)[:100]} | {
        (2, "v0"),
        (99, "v0"),
        (3, "gone"),
    }
    excluded |= {(4, candidate_id) for candidate_id in candidates}
    exclusion_rows = [*excluded, *excluded, (None, "v0"), (5, None)]
    result_df = top_matches(
        to_vector_set(spark, queries, length=list(k_by_query.values())),
        to_vector_set(spark, candidates),
        F.col("length"),
        DOT,
        exclusions=spark.createDataFrame(exclusion_rows, "id bigint, group string"),
        sizing=sizing,
    )
    expected = brute_force.top_k_lists(
        queries,
        candidates,
        k_by_query,
        brute_force.dot,
        lambda *pair: pair not in excluded,
    )
    assert to_neighbor_lists(result_df.collect()) == expected


@parametrize_sizing
def test_top_matches_excludes_candidate_groups(spark, sizing):
    candidates = make_vectors_with_duplicates(120)
    queries = dict(enumerate(make_clustered_vectors(12)))
    movie_ids = {
        candidate_id: [None, 1, 1, 2, 3][i % 5]
        for i, candidate_id in enumerate(candidates)
    }
    excluded = {(query_id, 1 + query_id % 3) for query_id in queries}
    result_df = top_matches(
        to_vector_set(spark, queries),
        to_vector_set(spark, candidates, movie_id=list(movie_ids.values())),
        10,
        exclusions=spark.createDataFrame(list(excluded), "id bigint, group bigint"),
        group="movie_id",
        sizing=sizing,
    )
    expected = brute_force.top_k_lists(
        queries,
        candidates,
        10,
        brute_force.rounded_cosine,
        lambda query_id, candidate_id: (query_id, movie_ids[candidate_id])
        not in excluded,
    )
    assert to_neighbor_lists(result_df.collect()) == expected


@pytest.mark.parametrize("tile_rows", [100_000, 1500], ids=["one shard", "many shards"])
def test_approximate_search_meets_recall_target(spark, tile_rows):
    matrix = make_clustered_vectors(6000, clusters=40)
    matrix[1:200:2] = matrix[0:200:2]
    vectors = to_vector_set(spark, dict(enumerate(matrix)))
    sizing = Sizing(tile_values=tile_rows * 128, direct_work=0)

    exact = to_neighbor_lists(nearest_others(vectors, 10).collect())
    approx = to_neighbor_lists(
        nearest_others(vectors, 10, recall=0.9, sizing=sizing).collect()
    )
    assert all(len(dict(approx[query_id])) == 10 for query_id in exact)
    hits = sum(
        score >= exact[query_id][-1][1]
        for query_id in exact
        for _, score in approx[query_id]
    )
    assert 0.9 * 60_000 <= hits < 60_000
    assert all(
        score == brute_force.rounded_cosine(matrix[7], matrix[neighbor_id])
        for neighbor_id, score in approx[7]
    )

    exact_pairs = set(close_pairs(vectors, 0.95).collect())
    approx_pairs = close_pairs(vectors, 0.95, recall=0.95, sizing=sizing).collect()
    assert set(approx_pairs) < exact_pairs
    assert len(approx_pairs) == len(set(approx_pairs)) >= 0.95 * len(exact_pairs)
    assert {(i, i + 1, 1.0) for i in range(0, 200, 2)} <= set(approx_pairs)


def test_approximate_search_returns_full_top_k_for_near_duplicates(spark):
    matrix = make_clustered_vectors(3000)
    matrix[:1000] = matrix[0] + np.random.default_rng(1).normal(0, 1e-3, (1000, 40))
    vectors = to_vector_set(spark, dict(enumerate(matrix)))
    sizing = Sizing(tile_values=400 * 128)
    neighbors = to_neighbor_lists(
        nearest_others(vectors, 5, recall=0.9, sizing=sizing).collect()
    )
    assert all(
        list(dict(neighbors[query_id]).values()) == [1.0] * 5
        for query_id in range(1000)
    )


def test_hot_cell_is_split_across_shards(spark):
    vectors = to_vector_set(spark, make_vectors_with_duplicates(3000))
    index = CandidateIndex.build(
        vectors, 3000, ROUNDED_COSINE, Sizing(tile_values=200 * 128)
    )
    shard_sizes = dict(index.rows.groupBy("shard").count().collect())
    assert sorted(shard_sizes) == list(range(15))
    assert max(shard_sizes.values()) < 260


@pytest.fixture
def visits(monkeypatch):
    """Record the vector dimension, shard count and total shard probes for each routing step."""
    calls, original_visit = [], CandidateIndex.visit

    def visit_spy(index, queries, shards):
        routed = original_visit(index, queries, shards)
        calls.append((index.candidates.width, index.shards, routed.demand.sum()))
        return routed

    monkeypatch.setattr(CandidateIndex, "visit", visit_spy)
    return calls


def test_full_video_vectors_are_routed_to_few_shards(spark, data_root, visits):
    vectors = VectorSet.of(DataFolder(spark, f"{data_root}/sf0.1").vectors())
    sharded = nearest_others(
        vectors, 20, sizing=Sizing(tile_values=480 * 300)
    ).toArrow()
    dim, num_shards, extra_probes = visits[-1]
    assert (
        dim == 300
        and num_shards >= 10
        and extra_probes < 0.25 * vectors.count * (num_shards - 1)
    )
    unsharded = nearest_others(vectors, 20).toArrow()
    assert to_neighbor_lists(sharded.to_pylist()) == to_neighbor_lists(
        unsharded.to_pylist()
    )


def test_dot_product_search_prunes_low_norm_shards(spark, visits):
    scales = np.random.default_rng(0).lognormal(size=(1200, 1))
    vectors = to_vector_set(
        spark, dict(enumerate(make_clustered_vectors(1200, 10) * scales))
    )
    top_matches(vectors, vectors, 5, DOT, sizing=Sizing(tile_values=100 * 128))
    _, num_shards, extra_probes = visits[-1]
    assert num_shards == 12 and extra_probes < 0.25 * vectors.count * (num_shards - 1)


def test_rejects_mismatched_vector_dimensions(spark):
    with pytest.raises(ValueError, match="found 2 to 3"):
        to_vector_set(spark, {"a": [1.0, 2.0], "b": [1.0, 2.0, 3.0]})


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.tuples(*[st.integers(-3, 3)] * 3).filter(any), min_size=1, max_size=40),
    st.sampled_from(list(SCORERS)),
    st.integers(1, 12),
    st.integers(1, 6),
)
def test_single_tile_matches_brute_force_with_ties(points, metric, k, num_cells):
    vectors = {i: [*point] + [0] * 9 for i, point in enumerate(points)}
    matrix = np.array(list(vectors.values()), dtype=np.float32)
    cells = Cells.learn(matrix, num_cells, metric)
    table = to_arrow_table(
        vectors,
        group=list(vectors),
        cell=cells.nearest(compute_sketches(metric.points(matrix), cells.basis)),
        wanted=[k] * len(points),
        floor=[-math.inf] * len(points),
    )
    batches = top_k_in_tile(table, Shard(table, metric, cells), table, math.inf)
    actual = to_neighbor_lists(row for batch in batches for row in batch.to_pylist())
    assert actual == brute_force.top_k_lists(
        vectors, vectors, k, SCORERS[metric], operator.ne
    )


def test_approximate_dot_product_search_meets_recall_target(spark):
    users, movies = (
        to_vector_set(
            spark, dict(enumerate(make_clustered_vectors(count, 10, 40, seed)))
        )
        for seed, count in enumerate([3000, 25_000])
    )
    exact = to_neighbor_lists(top_matches(users, movies, 10, DOT).collect())
    approx_df = top_matches(
        users, movies, 10, DOT, recall=0.9, sizing=Sizing(direct_work=0)
    )
    approx = to_neighbor_lists(approx_df.collect())
    assert all(len(dict(approx[user_id])) == 10 for user_id in exact)
    assert (
        sum(
            score >= exact[user_id][-1][1]
            for user_id in exact
            for _, score in approx[user_id]
        )
        >= 27_000
    )
