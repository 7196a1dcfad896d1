"""Test pivot index deduplication against a brute-force all-pairs comparison."""

import numpy as np
import pytest

from reelkin.llm.embedding_dedup import PivotIndexConfig, group_near_vectors
from tests.llm.corpus import collect_by_id, reference_components, with_clashing_columns
from tests.tables import frame, to_sorted_tuples

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def rotate_to_cosine(vectors, cosine, rng):
    """Return a random unit vector with exactly the given cosine similarity to each of ``vectors``."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    return (
        cosine * unit_vectors
        + np.sqrt(1 - cosine**2)
        * orthogonal
        / np.linalg.norm(orthogonal, axis=1)[:, None]
    )


def search(spark, vectors, labels, index=PivotIndexConfig()):
    """Return the pivot index results and the ground-truth adjacency matrix."""
    vectors = vectors.astype(np.float32).astype(float)
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    rows_by_id = collect_by_id(
        group_near_vectors(frame(spark, EMBEDDINGS_SCHEMA, rows), index=index), "vec_id"
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    return [rows_by_id[vec_id] for vec_id in range(len(rows))], adjacency


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(1500, 64))
    vectors = np.vstack(
        [
            base_vectors,
            rotate_to_cosine(base_vectors, 0.9801, rng),
            rotate_to_cosine(base_vectors, 0.9799, rng),
        ]
    )
    results, adjacency = search(spark, vectors, np.zeros(len(vectors), int))
    link_counts = np.array([row["n_links"] for row in results])
    assert (link_counts <= adjacency.sum(axis=1)).all()
    assert link_counts.sum() >= 0.99 * adjacency.sum() > 0


def test_high_recall_on_single_dense_cluster(spark):
    rng = np.random.default_rng(3)
    base_vectors = rotate_to_cosine(np.ones((2500, 64)), np.sqrt(0.88), rng)
    vectors = np.vstack([base_vectors, rotate_to_cosine(base_vectors, 0.9801, rng)])
    results, adjacency = search(spark, vectors, np.zeros(len(vectors), int))
    link_counts = np.array([row["n_links"] for row in results])
    assert (link_counts <= adjacency.sum(axis=1)).all()
    assert link_counts.sum() >= 0.99 * adjacency.sum() > 0


@pytest.mark.parametrize("block_rows", [8192, 40])
def test_skewed_group_of_near_and_exact_duplicates_matches_brute_force(
    spark, block_rows
):
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(600, 32))
    near_duplicates = rotate_to_cosine(np.tile(base_vectors[0], (300, 1)), 0.99, rng)
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                near_duplicates,
                near_duplicates[:50],
                base_vectors[[1] * 90],
            ]
        )
    )
    labels = rng.integers(2, size=len(vectors))
    results, adjacency = search(
        spark, vectors, labels, PivotIndexConfig(block_rows=block_rows)
    )
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert [row["n_links"] for row in results] == adjacency.sum(axis=1).tolist()
    assert {row["vec_id"]: row["component_id"] for row in results} == components
    assert {row["vec_id"] for row in results if row["kept"]} == set(components.values())


def test_invalid_and_incomparable_rows_have_no_links(spark, salted_joins):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0], 2)]
    rows += [(23, [1.0, 1.0, 0.0], 1), (None, [1.0, 1.0], 1)]
    near_duplicates = [(31, [1.0, 1.0], 1), (31, [1.0, 1.0], 1), (30, [3e38, 3e38], 1)]
    vectors_df = with_clashing_columns(
        frame(spark, EMBEDDINGS_SCHEMA, rows + near_duplicates), "n_links", "kept"
    )
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    expected_linked = [(30, 2, 30, True), (31, 2, 30, False), (31, 2, 30, False)]
    assert to_sorted_tuples(group_near_vectors(vectors_df)) == to_sorted_tuples(
        expected_singletons + expected_linked
    )


def test_empty_input(spark):
    assert group_near_vectors(frame(spark, EMBEDDINGS_SCHEMA, [])).count() == 0
