"""Tests for the tag model, neighbor lists and content jobs."""

import json
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelkin.models.clusters import cluster_vectors
from reelkin.operators.embedding import filter_valid_vectors
from reelkin.operators.neighbors import attach_neighbors
from reelkin.operators.search import VectorSet, nearest_others
from reelkin.queries import catalog
from reelkin.sources.tables import read_catalog
from tests.tables import frame, to_sorted_tuples

VECTORS_SCHEMA = "id string, features array<float>"


def sentences(dataset):
    video_tags = to_sorted_tuples(
        dataset.catalog().select("id", F.array_compact("tags"))
    )
    return {video_id: tags for video_id, tags in video_tags if tags}


def ranked_lists(rows):
    neighbors_by_id = defaultdict(list)
    for video_id, rank, neighbor_id, score in to_sorted_tuples(rows):
        neighbors_by_id[video_id].append((neighbor_id, score))
        assert rank == len(neighbors_by_id[video_id])
    return neighbors_by_id


def test_attaches_scored_neighbors_to_documents(spark):
    points = {
        "a": [1, 0],
        "b": [3, 4],
        "c": [0, 2],
        "d": [-1, 0],
        "e": [2, 0],
        "zero": [0, 0],
    }
    vectors_df = frame(spark, VECTORS_SCHEMA, points.items())
    neighbors_df = nearest_others(
        VectorSet.of(filter_valid_vectors(vectors_df, width=2)), 20
    )
    assert dict(
        to_sorted_tuples(attach_neighbors(vectors_df.select("id"), neighbors_df))
    ) == {
        "a": ["e-1.0", "b-0.6", "c-0.0", "d--1.0"],
        "b": ["c-0.8", "a-0.6", "e-0.6", "d--0.6"],
        "c": ["b-0.8", "a-0.0", "d-0.0", "e-0.0"],
        "d": ["c-0.0", "b--0.6", "a--1.0", "e--1.0"],
        "e": ["a-1.0", "b-0.6", "c-0.0", "d--1.0"],
    }


def test_read_catalog_rejects_invalid_schema(odd, tmp_path):
    invalid_df = (
        odd.table("video_crawls").drop("watch").withColumn("tags", F.lit("a b"))
    )
    invalid_df.write.parquet(f"{tmp_path}/crawls")
    with pytest.raises(
        ValueError, match="tags is string, expected array.*watch is missing"
    ):
        read_catalog(odd.spark, f"{tmp_path}/crawls")


@pytest.mark.parametrize(("directions", "expected"), [(1, 1), (3, 3), (9, 6)])
def test_duplicate_vectors_do_not_reduce_cluster_count(spark, directions, expected):
    duplicate_rows = [(f"copy{i}", [2 ** (i % 3), 0]) for i in range(300)]
    distinct_rows = [(f"other{i}", [1, i * 1e-7]) for i in range(1, directions)]
    actual = to_sorted_tuples(
        cluster_vectors(
            frame(spark, VECTORS_SCHEMA, duplicate_rows + distinct_rows),
            6,
            iterations=2,
        )
    )
    assert len({cluster for _, cluster, _ in actual}) == expected
    assert {
        cluster for vector_id, cluster, _ in actual if vector_id.startswith("copy")
    } == {"copy0"}
