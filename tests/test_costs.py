"""Tests that wide vectors are shuffled and copied only a few times, regardless of pair count."""

import numpy as np
import pyarrow as pa
from reelkin.operators.arrays import to_vectors
from reelkin.operators.search import ROUNDED_COSINE, Sizing, VectorSet
from reelkin.operators.search.index import CandidateIndex
from reelkin.operators.search.kernel import Shard
from reelkin.operators.search.space import Cells
from tests.costs import measure_peak_bytes
from tests.tables import to_sorted_tuples


def random_vectors(spark, count, dim=300):
    matrix = np.random.default_rng(count).normal(size=(count, dim)).astype(np.float32)
    return matrix, to_vector_set(spark, matrix)


def to_vector_set(spark, matrix):
    table = pa.table({"id": np.arange(len(matrix)), "features": to_vectors(matrix)})
    return VectorSet.of(spark.createDataFrame(table))


def cosines(x, y):
    return (x * y).sum(axis=1) / np.linalg.norm(x, axis=1) / np.linalg.norm(y, axis=1)


def test_shard_does_not_copy_vectors():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(20_000, 8)) @ rng.normal(size=(8, 300))
    ids = rng.permutation(20_000)
    cells = Cells.learn(matrix[:500], 2, ROUNDED_COSINE)
    table = pa.table({"id": ids, "cell": ids % 2, "features": to_vectors(matrix)})
    assert (
        measure_peak_bytes(lambda: Shard(table, ROUNDED_COSINE, cells))
        < matrix.nbytes / 3
    )


def test_float64_shards_use_no_more_memory_than_float32_shards(spark):
    matrix, float32_vectors = random_vectors(spark, 400)
    sizing = Sizing(held_bytes=matrix.nbytes // 2)
    vector_sets = float32_vectors, to_vector_set(spark, matrix.astype(np.float64))
    assert [
        CandidateIndex.build(vectors, 400, ROUNDED_COSINE, sizing).shards
        for vectors in vector_sets
    ] == [2, 4]


def test_shard_scan_processes_queries_in_batches(spark):
    candidates, queries = (random_vectors(spark, count, 4)[1] for count in (10, 25_000))
    index = CandidateIndex.build(candidates, queries.count, ROUNDED_COSINE, Sizing())

    def count_rows(batch, *_):
        yield pa.record_batch({"held": [len(batch)]})

    batch_sizes = index.scan(
        index.visit_only_shard(queries.rows, queries.count), count_rows, "held bigint"
    )
    max_batch_rows, total_rows = batch_sizes.selectExpr(
        "max(held)", "sum(held)"
    ).first()
    assert max_batch_rows <= 10_000 and total_rows == 25_000


def test_shard_scan_uses_smaller_batches_for_high_dimensional_queries(spark):
    matrix = np.random.default_rng(0).normal(size=(4500, 300))
    candidates = to_vector_set(spark, matrix[:10])
    queries = to_vector_set(spark, matrix)
    index = CandidateIndex.build(candidates, queries.count, ROUNDED_COSINE, Sizing())

    def count_rows(batch, *_):
        yield pa.record_batch({"held": [len(batch)]})

    batch_sizes = index.scan(
        index.visit_only_shard(queries.rows, queries.count), count_rows, "held bigint"
    )
    max_batch_rows, total_rows = batch_sizes.selectExpr(
        "max(held)", "sum(held)"
    ).first()
    assert max_batch_rows * matrix[0].nbytes < 6 * 10**6 and total_rows == 4500
