"""Near-duplicate detection for embeddings using a pivot-permutation index.

Similar vectors rank a set of reference points (pivots) in nearly the same order by distance. Each
vector's signature lists its nearest pivots, nearest first, and the vector is added to the posting
lists of the first few. Two vectors in a list are candidates if their signatures share enough
pivots, and are linked if their exact cosine similarity meets the threshold. Signatures of similar
vectors overlap less when pivots are densely clustered, so each run estimates the recall of its
index and increases the signature size and posting count as needed.

Identical vectors are indexed once. Long posting lists are split into blocks, and each pair of
blocks forms a tile. A tile emits link counts and a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.slots import explode_slots, hash_slot
from reelkin.llm.frames import salted_join
from reelkin.llm.tasks import UnionFind, group_starts, rebatch_by_group
from reelkin.operators.arrays import (
    chunk_slices,
    list_lengths,
    row_dots,
    to_matrix,
    to_vectors,
)
from reelkin.operators.graph import connected_components
from reelkin.workspace import materialize_scratch_table

_TILE_KEY = ("list_id", "low", "high")
_SCORES_PER_STEP = 2**22
_FLAGS_PER_STEP = 2**26
_RECALL_PROBES = 4096

Pivots = dict[int, np.ndarray]


@dataclass(frozen=True)
class PivotIndexConfig:
    """Initial index parameters and the target recall used to tune them.

    Attributes:
        described_by: Number of nearest pivots in a vector's signature.
        posted_to: Number of nearest pivots whose posting lists include the vector.
        min_shared: Minimum number of pivots two signatures must share to be a candidate pair.
        block_rows: Approximate maximum number of vectors per block of a long posting list.
        max_sample_values: Maximum number of scalar values in the pivot sample, which bounds the
            broadcast size. Below this cap, about ``4 * sqrt(n)`` of the ``n`` vectors are sampled.
        min_recall: Minimum recall on synthetic pairs whose similarity equals the threshold.
    """

    described_by: int = 12
    posted_to: int = 4
    min_shared: int = 4
    block_rows: int = 8192
    max_sample_values: int = 2**23
    min_recall: float = 0.99

    def __post_init__(self) -> None:
        if not (
            0 < self.posted_to <= self.described_by
            and self.min_shared <= self.described_by
        ):
            raise ValueError("posted_to and min_shared must be from 1 to described_by")
        if not 0 <= self.min_recall <= 1:
            raise ValueError("min_recall must be from 0 to 1")


def group_near_vectors(
    vectors_df: DataFrame,
    threshold: float = 0.98,
    index: PivotIndexConfig = PivotIndexConfig(),
) -> DataFrame:
    """Group near-duplicate ``(vec_id, embedding, label)`` rows into connected components.

    Rows with the same label are linked if their cosine similarity is at least ``threshold``.
    Every row is indexed, and every link is verified in double precision. A row is never linked if
    its id or label is null, or its vector is null, empty, zero or has a null or non-finite value.
    Vectors of different dimensions are never linked. Duplicate rows are retained and linked.

    Returns:
        One row per input row, with ``vec_id``, ``n_links`` (number of links to other rows),
        ``component_id`` (smallest id in its component) and ``kept`` (whether the two ids match).
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    hashed_df = vectors_df.select("vec_id", "embedding", "label").withColumn(
        "id", _vector_digest()
    )
    distinct_df = materialize_scratch_table(
        hashed_df.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            F.first("embedding").alias("embedding"),
            F.first("label").alias("label"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
    )
    pivots = choose_pivots(distinct_df, threshold, index)
    index = tune_index_for_recall(
        index, pivots, _sample_probes(distinct_df, index), threshold
    )
    matches_df = materialize_scratch_table(
        _tiles(_assign_pivots(distinct_df, pivots, index), index)
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "block")
        .mapInArrow(
            partial(_search_tiles, threshold=threshold, index=index),
            "id string, root string, links bigint",
        )
    )
    edges_df = matches_df.filter("id <> root").selectExpr("id AS id_a", "root AS id_b")
    components_df = materialize_scratch_table(
        connected_components(distinct_df, edges_df)
        .join(distinct_df, "id")
        .join(matches_df.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .selectExpr(
            "id", "group_id", "first_id", "zeroifnull(links) + copies - 1 AS n_links"
        )
    )
    min_ids_df = components_df.groupBy("group_id").agg(
        F.min("first_id").alias("component_id")
    )
    return (
        salted_join(
            hashed_df.select("vec_id", "id"),
            salted_join(components_df, min_ids_df, "group_id"),
            "id",
            "left",
        )
        .selectExpr(
            "vec_id",
            "zeroifnull(n_links) AS n_links",
            "nvl(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def choose_pivots(
    distinct_df: DataFrame, threshold: float, index: PivotIndexConfig
) -> Pivots:
    """Select unit-norm pivots for each vector dimension from a bounded sample.

    A sampled vector is skipped if it is within twice the threshold angle of an earlier one. Many
    pivots inside one cluster of near-duplicates would give its members unrelated signatures.
    """
    num_vectors, max_dim = distinct_df.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    sample_size = min(
        4 * math.isqrt(num_vectors), index.max_sample_values // (max_dim or 1)
    )
    sampled_df = distinct_df.filter(
        hash_slot(max(num_vectors, 1), "id") < 2 * sample_size
    )
    sample = (
        sampled_df.orderBy("id")
        .limit(sample_size)
        .select("embedding")
        .toArrow()["embedding"]
    )
    max_similarity = math.cos(2 * math.acos(threshold))
    pivots = {}
    for dim, _, unit_vectors in _normalize_by_dimension(sample):
        keep_mask = np.ones(len(unit_vectors), bool)
        for chunk in chunk_slices(
            len(unit_vectors), _SCORES_PER_STEP // len(unit_vectors) + 1
        ):
            is_similar = (
                unit_vectors[chunk] @ unit_vectors[: chunk.stop].T >= max_similarity
            )
            keep_mask[chunk] = ~np.tril(is_similar, chunk.start - 1).any(axis=1)
        pivots[dim] = unit_vectors[keep_mask]
    return pivots


def tune_index_for_recall(
    index: PivotIndexConfig,
    pivots: Pivots,
    probes: pa.Array | pa.ChunkedArray,
    threshold: float,
) -> PivotIndexConfig:
    """Increase ``posted_to`` and ``described_by`` until every dimension meets ``min_recall``.

    Whether a pair is found depends only on its two vectors and the pivots. True matches can be too
    rare to sample, so each probe gets two synthetic neighbors exactly at the threshold: one in a
    random direction, and one in a direction along which the sampled vectors vary.
    """
    rng = np.random.default_rng(0)
    for dim, _, unit_vectors in _normalize_by_dimension(probes):
        pivot_vectors = pivots.get(dim, ())
        noise = rng.normal(size=unit_vectors.shape)
        for directions in (noise, np.roll(unit_vectors, 1, axis=0) + 1e-6 * noise):
            # Once a vector is in every posting list, no pair can be missed.
            while index.posted_to < len(pivot_vectors):
                neighbors = _rotate_towards(unit_vectors, directions, threshold)
                if (
                    _estimate_recall(unit_vectors, neighbors, pivot_vectors, index)
                    >= index.min_recall
                ):
                    break
                num_postings = math.ceil(1.25 * index.posted_to)
                signature_size = math.ceil(
                    index.described_by * num_postings / index.posted_to
                )
                index = replace(
                    index, posted_to=num_postings, described_by=signature_size
                )
    return index


def _sample_probes(distinct_df: DataFrame, index: PivotIndexConfig) -> pa.ChunkedArray:
    """Return a bounded sample of the vectors, drawn independently of the pivots."""
    num_vectors, max_dim = distinct_df.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    sample_size = min(
        _RECALL_PROBES, index.max_sample_values // (4 * (max_dim or 1)) + 1
    )
    sample_hash = F.xxhash64(F.lit("probe"), "id")
    sampled_df = distinct_df.filter(
        hash_slot(max(num_vectors, 1), sample_hash) < 2 * sample_size
    )
    return (
        sampled_df.orderBy(sample_hash, "id")
        .limit(sample_size)
        .select("embedding")
        .toArrow()["embedding"]
    )


def _rotate_towards(
    unit_vectors: np.ndarray, directions: np.ndarray, cosine: float
) -> np.ndarray:
    """Rotate each unit vector towards its direction by the angle with the given ``cosine``."""
    orthogonal = _normalize(
        directions - unit_vectors * row_dots(directions, unit_vectors)[:, None]
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def _estimate_recall(
    left: np.ndarray,
    right: np.ndarray,
    pivot_vectors: np.ndarray,
    index: PivotIndexConfig,
) -> float:
    """Return the fraction of unit vector pairs that the index would select as candidates."""
    signatures = [
        _nearest_pivots(side, pivot_vectors, index.described_by)
        for side in (left, right)
    ]

    def count_shared(prefix_length: int) -> np.ndarray:
        merged_ids = np.sort(
            np.hstack([ids[:, :prefix_length] for ids in signatures]), axis=1
        )
        return (merged_ids[:, 1:] == merged_ids[:, :-1]).sum(axis=1)

    return np.mean(
        (count_shared(index.posted_to) > 0)
        & (count_shared(index.described_by) >= index.min_shared)
    )


def _nearest_pivots(
    unit_vectors: np.ndarray, pivot_vectors: np.ndarray, k: int
) -> np.ndarray:
    pivot_ids = np.tile(np.arange(k, dtype=np.int32), (len(unit_vectors), 1))
    effective_k = min(k, len(pivot_vectors))
    for chunk in chunk_slices(
        len(unit_vectors), _SCORES_PER_STEP // len(pivot_vectors) + 1
    ):
        distances = -(unit_vectors[chunk] @ pivot_vectors.T)
        top_k_ids = np.argpartition(distances, effective_k - 1, axis=1)[:, :effective_k]
        order = np.take_along_axis(distances, top_k_ids, axis=1).argsort(axis=1)
        pivot_ids[chunk, :effective_k] = np.take_along_axis(top_k_ids, order, axis=1)
    return pivot_ids


def _vector_digest() -> Column:
    """Return a hash of the row's label and vector, or null if the row is invalid."""
    finite_sql = (
        "forall(embedding, value -> nvl(abs(value) < double('Infinity'), false))"
    )
    is_valid_vector = F.expr(f"{finite_sql} AND exists(embedding, value -> value <> 0)")
    digest = F.md5(F.to_json(F.struct("label", "embedding")))
    return F.when(
        F.isnotnull("vec_id") & F.isnotnull("label") & is_valid_vector, digest
    )


def _assign_pivots(
    distinct_df: DataFrame, pivots: Pivots, index: PivotIndexConfig
) -> DataFrame:
    """Add a ``pivots`` column with the ids of each vector's nearest pivots, nearest first.

    If a dimension has too few pivots, all its signatures are padded with the same unused ids.
    """
    pivots_bc = distinct_df.sparkSession.sparkContext.broadcast(pivots)

    @F.arrow_udf("array<int>")
    def compute_signatures(embeddings: pa.Array) -> pa.Array:
        pivot_ids = np.tile(
            np.arange(index.described_by, dtype=np.int32), (len(embeddings), 1)
        )
        for dim, indices, unit_vectors in _normalize_by_dimension(embeddings):
            if dim in pivots_bc.value:
                pivot_ids[indices] = _nearest_pivots(
                    unit_vectors, pivots_bc.value[dim], index.described_by
                )
        return to_vectors(pivot_ids)

    return materialize_scratch_table(
        distinct_df.withColumn("pivots", compute_signatures("embedding"))
    )


def _tiles(signatures_df: DataFrame, index: PivotIndexConfig) -> DataFrame:
    """Build the posting lists, split them into blocks and replicate each block to its tiles."""
    postings_df = signatures_df.withColumn(
        "pivot", F.explode(F.slice("pivots", 1, index.posted_to))
    )
    postings_df = postings_df.withColumn(
        "list", F.struct("label", F.size("embedding").alias("length"), "pivot")
    )
    # More blocks increase parallelism, but each one shuffles another copy of the list. A list of
    # typical size is therefore split only as needed to fit in a task.
    typical_size = 2 * math.isqrt(signatures_df.count()) + 1
    blocks_sql = f"ceil(greatest(sqrt(count / {typical_size}), count / {index.block_rows})) AS blocks"
    list_sizes_df = postings_df.groupBy("list").count().filter("count > 1")
    lists_df = materialize_scratch_table(
        list_sizes_df.selectExpr(
            "list", "monotonically_increasing_id() AS list_id", blocks_sql
        )
    )
    return (
        salted_join(postings_df, lists_df, "list")
        .withColumn("block", hash_slot(F.col("blocks"), "id"))
        .withColumn("other", explode_slots(F.col("blocks")))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(*_TILE_KEY, "block", "pivot", "pivots", "id", "copies", "embedding")
    )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float, index: PivotIndexConfig
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, _TILE_KEY):
        link_counts = np.zeros(len(batch), np.int64)
        roots = np.arange(len(batch))
        copy_counts = np.asarray(batch["copies"])
        for start, stop in pairwise([*group_starts(batch, _TILE_KEY), len(batch)]):
            union_find = UnionFind(stop - start)
            for left, right in _find_similar_pairs(batch[start:stop], threshold, index):
                np.add.at(link_counts, start + left, copy_counts[start + right])
                np.add.at(link_counts, start + right, copy_counts[start + left])
                union_find.link(left, right)
            roots[start:stop] = start + union_find.roots
        output_columns = {
            "id": batch["id"],
            "root": batch["id"].take(roots),
            "links": link_counts,
        }
        yield pa.record_batch(output_columns).filter(link_counts > 0)


def _find_similar_pairs(
    tile: pa.RecordBatch, threshold: float, index: PivotIndexConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of matching pairs in a tile.

    To avoid double counting, a pair is emitted only from its lowest-numbered shared posting list.
    """
    block_ids = np.asarray(tile["block"])
    signatures = to_matrix(tile["pivots"])
    all_left, right = (
        np.flatnonzero(block_ids == tile[side][0].as_py()) for side in ("low", "high")
    )
    unique_pivots, local_ids = np.unique(signatures, return_inverse=True)
    is_posted = np.arange(index.described_by) < index.posted_to
    in_signature, in_lower_list = np.zeros((2, len(unique_pivots), len(right)), bool)
    columns = np.arange(len(right))[:, None]
    in_signature[local_ids[right], columns] = True
    in_lower_list[local_ids[right], columns] = is_posted & (
        signatures[right] < tile["pivot"][0].as_py()
    )
    unit_vectors = _normalize(to_matrix(tile["embedding"]))

    pairs_per_step = min(_SCORES_PER_STEP, _FLAGS_PER_STEP // index.described_by)
    for chunk in chunk_slices(len(all_left), pairs_per_step // max(1, len(right)) + 1):
        left = all_left[chunk]
        shared_counts = in_signature[local_ids[left]].sum(axis=1, dtype=np.uint16)
        is_redundant = in_lower_list[local_ids[left][:, is_posted]].any(axis=1)
        is_candidate = (
            (shared_counts >= index.min_shared)
            & ~is_redundant
            & (left[:, None] < right)
        )
        rows = is_candidate.any(axis=1)
        columns = is_candidate.any(axis=0)
        is_similar = (
            unit_vectors[left[rows]] @ unit_vectors[right[columns]].T >= threshold
        )
        row_idx, col_idx = np.nonzero(is_candidate[np.ix_(rows, columns)] & is_similar)
        yield left[rows][row_idx], right[columns][col_idx]


def _normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt(row_dots(scaled, scaled))[:, None]


def _normalize_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(dimension, row indices, unit vectors)`` for each distinct vector dimension."""
    dims = list_lengths(vectors)
    for dim in np.unique(dims).tolist():
        indices = np.flatnonzero(dims == dim)
        yield dim, indices, _normalize(to_matrix(vectors.take(indices)))
