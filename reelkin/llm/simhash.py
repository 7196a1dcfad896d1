"""Detect near-duplicate documents using SimHash fingerprints and a self-join of their binary trie.

The join traverses pairs of trie nodes top-down and prunes a pair once the Hamming distance between
their prefixes exceeds the distance budget. Near the root this would prune almost nothing. However,
two matching fingerprints differ by at most half the budget in one of their halves, so the traversal
runs twice, once with each half leading, and allows the leading half only half the budget.

Spark expands node pairs that are too large for one task; smaller pairs are finished within tasks.
Fingerprints are deduplicated first, and tasks emit spanning trees instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.slots import explode_slots
from reelkin.llm.frames import salted_join, pack_row_struct
from reelkin.llm.tasks import UnionFind, group_starts, map_texts, rebatch_by_group
from reelkin.operators.arrays import chunk_slices
from reelkin.operators.graph import connected_components
from reelkin.operators.ranking import greatest_per_key
from reelkin.workspace import materialize_scratch_table

BITS = 64
HASH_SEED = 42
_HALF_BITS = BITS // 2
_MIN_DEPTH = 6
_BITS_PER_STEP = 2
_PAIRS_PER_STEP = 2**16
_PAIR_KEY = ("trie", "depth", "low", "high")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_task_rows: int = 200_000,
) -> DataFrame:
    """Label each row with its ``fingerprint`` and the smallest ``doc_id`` in its connected component.

    Fingerprints match if their Hamming distance is at most ``max_distance``; no match is missed.
    Texts without words, including nulls, have fingerprint 0 and are matched like any other.
    Duplicate rows are preserved. ``component_id`` is null only if every id in the group is null.

    Returns:
        ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``group_id``, which is the
        group's lowest fingerprint.
    """
    hash_text = partial(fingerprint, shingle_words=shingle_words)
    fingerprints = materialize_scratch_table(
        docs.select(
            "doc_id",
            _text_hash(),
            map_texts(partial(map, hash_text), "bigint").alias("fingerprint"),
        )
    )
    vertices = materialize_scratch_table(
        fingerprints.groupBy(F.col("fingerprint").alias("id")).agg(
            F.min("doc_id").alias("first_doc")
        )
    )
    edges = link_fingerprints(vertices, max_distance, max_task_rows)
    grouped = materialize_scratch_table(
        connected_components(vertices, edges).join(vertices, "id")
    )
    min_doc_ids = grouped.groupBy("group_id").agg(
        F.min("first_doc").alias("component_id")
    )
    components = salted_join(
        grouped.selectExpr("id AS fingerprint", "group_id"), min_doc_ids, "group_id"
    )
    return salted_join(fingerprints, components, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "component_id", "group_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate to exactly one unmodified row per group, choosing the smallest ``doc_id``."""
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    row_key = F.concat_ws(":", "doc_id", "text_hash").alias("identity")
    canonical_keys = (
        groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy("group_id")
        .agg(F.min(row_key).alias("identity"))
    )
    rows = docs.select(pack_row_struct(docs), "doc_id", _text_hash()).select(
        "row", row_key
    )
    deduplicated = greatest_per_key(rows, ["identity"], ["identity"])
    return deduplicated.join(canonical_keys, "identity", "left_semi").select("row.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash of a UTF-8 text after lowercasing ASCII letters.

    A bit is set if it is set in more than half of the shingle hashes. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
    hash_iter = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    hashes = np.fromiter(hash_iter, np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def link_fingerprints(
    vertices: DataFrame, max_distance: int, max_task_rows: int
) -> DataFrame:
    """Return edges ``(id_a, id_b)`` that give the same connected components as all matching pairs.

    ``vertices`` holds the distinct fingerprints in ``id``. A trie node pair is represented by the
    fingerprints under both nodes, each tagged with the prefix of its ``partner`` node. No task
    receives a pair with more than ``max_task_rows`` fingerprints.
    """
    if not 0 <= max_distance < BITS or max_task_rows < 2:
        raise ValueError(
            f"max_distance must be from 0 to {BITS - 1} and task_rows at least 2"
        )
    depth = min(
        _HALF_BITS,
        max(_MIN_DEPTH, (4 * vertices.count() // max_task_rows).bit_length()),
    )
    members = _build_initial_pairs(vertices, depth, max_distance)
    small_pairs = []
    while True:
        members = members.withColumn("pair", _pair_key(depth))
        pair_sizes = members.groupBy("pair").agg(
            F.count("*").alias("rows"),
            F.expr(
                "min(partner) = pair.low AND max(partner) = pair.high AS both_nodes_exist"
            ),
        )
        large_pairs = materialize_scratch_table(
            pair_sizes.filter(F.col("rows") > max_task_rows)
        )
        if large_pairs.isEmpty():
            small_pairs.append(members)
            break
        flagged = materialize_scratch_table(
            salted_join(members, large_pairs, "pair", "left")
        )
        small_pairs.append(flagged.filter("rows IS NULL").select(*members.columns))
        step = min(_BITS_PER_STEP, BITS - depth)
        depth += step
        members = (
            flagged.filter("both_nodes_exist")
            .withColumn("branch", explode_slots(2**step))
            .selectExpr(
                "id", "trie", "path", f"shiftleft(partner, {step}) | branch AS partner"
            )
            .filter(_within_distance(depth, max_distance))
        )

    unsigned_sort_key = F.col("path").bitwiseXOR(-(2**63))
    return (
        reduce(DataFrame.unionByName, small_pairs)
        .select("pair.*", "partner", "path", "id")
        .repartition(*_PAIR_KEY)
        .sortWithinPartitions(*_PAIR_KEY, unsigned_sort_key)
        .mapInArrow(
            partial(_link_node_pairs, budget=max_distance), "id_a bigint, id_b bigint"
        )
    )


def _text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def _node_prefix(depth: int) -> Column:
    return F.shiftrightunsigned("path", BITS - depth)


def _within_distance(depth: int, budget: int) -> Column:
    diff_bits = F.shiftleft(
        _node_prefix(depth).bitwiseXOR(F.col("partner")), BITS - depth
    )
    top_half_distance = F.bit_count(F.shiftrightunsigned(diff_bits, _HALF_BITS))
    return (F.bit_count(diff_bits) <= budget) & (top_half_distance <= budget // 2)


def _build_initial_pairs(vertices: DataFrame, depth: int, budget: int) -> DataFrame:
    """Skip the dense top levels by pairing nodes at ``depth`` within ``budget // 2`` bit flips."""
    flip_masks = [
        f"{sum(1 << bit for bit in bits)}L"
        for num_flips in range(budget // 2 + 1)
        for bits in combinations(range(depth), num_flips)
    ]
    swapped_halves = (
        f"shiftleft(id, {_HALF_BITS}) | shiftrightunsigned(id, {_HALF_BITS})"
    )
    return (
        vertices.selectExpr(
            "id", f"posexplode(array(id, {swapped_halves})) AS (trie, path)"
        )
        .withColumn("partner", F.expr(f"explode(array({', '.join(flip_masks)}))"))
        .withColumn("partner", _node_prefix(depth).bitwiseXOR(F.col("partner")))
    )


def _pair_key(depth: int) -> Column:
    return F.struct(
        "trie",
        F.lit(depth).alias("depth"),
        F.least(_node_prefix(depth), "partner").alias("low"),
        F.greatest(_node_prefix(depth), "partner").alias("high"),
    )


def _link_node_pairs(
    batches: Iterator[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, _PAIR_KEY):
        node_bounds = np.append(
            group_starts(batch, [*_PAIR_KEY, "partner"]), len(batch)
        )
        first = np.searchsorted(node_bounds, group_starts(batch, _PAIR_KEY))
        last = np.append(first[1:], len(node_bounds) - 1) - 1
        both_nodes_exist = (first < last) | np.equal(batch["low"], batch["high"])[
            node_bounds[first]
        ]
        pairs = node_bounds[np.stack([first, first + 1, last, last + 1])][
            :, both_nodes_exist
        ]
        union_find = UnionFind(len(batch))
        for left, right in _traverse_node_pairs(
            np.asarray(batch["path"]).view(np.uint64), pairs, budget
        ):
            union_find.link(left, right)
        ids = np.asarray(batch["id"])
        has_edge = ids != ids[union_find.roots]
        yield pa.record_batch(
            {"id_a": ids[union_find.roots][has_edge], "id_b": ids[has_edge]}
        )


def _traverse_node_pairs(
    paths: np.ndarray, pairs: np.ndarray, budget: int
) -> Iterator[np.ndarray]:
    """Traverse node pairs and yield the indices of leaf pairs within the distance budget.

    A node is a contiguous range of the sorted ``paths``, and each column of ``pairs`` holds the
    start and stop of two nodes. Each step skips to the next bit at which either node branches.
    The traversal is depth-first with a limited batch size to bound memory use.
    """
    stack = [pairs]
    while stack:
        pairs = stack.pop()
        first_a = paths[pairs[0]]
        first_b = paths[pairs[2]]
        suffix_mask = _smear_bits_right(
            (first_a ^ paths[pairs[1] - 1]) | (first_b ^ paths[pairs[3] - 1])
        )
        diff_bits = (first_a ^ first_b) & ~suffix_mask
        top_half_distance = np.bitwise_count(diff_bits >> _HALF_BITS)
        within_budget = (np.bitwise_count(diff_bits) <= budget) & (
            top_half_distance <= budget // 2
        )
        yield pairs[::2, within_budget & (suffix_mask == 0)]

        should_expand = within_budget & (suffix_mask > 0)
        start_a, stop_a, start_b, stop_b = pairs[:, should_expand]
        branch_bit = (suffix_mask[should_expand] >> 1) + 1
        split_a = _first_with_bit(paths, start_a, stop_a, branch_bit)
        split_b = _first_with_bit(paths, start_b, stop_b, branch_bit)
        children = np.hstack(
            [
                np.stack([*a, *b])
                for a in ((start_a, split_a), (split_a, stop_a))
                for b in ((start_b, split_b), (split_b, stop_b))
            ]
        )
        non_empty = (children[0] < children[1]) & (children[2] < children[3])
        children = children[:, non_empty & (children[0] <= children[2])]
        stack += [
            children[:, chunk]
            for chunk in chunk_slices(children.shape[1], _PAIRS_PER_STEP)
        ]


def _smear_bits_right(values: np.ndarray) -> np.ndarray:
    """Set every bit below the highest set bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | (values >> shift)
    return values


def _first_with_bit(
    paths: np.ndarray, start: np.ndarray, stop: np.ndarray, bit: np.ndarray
) -> np.ndarray:
    """Binary search each range for the index of the first path with ``bit`` set, or ``stop`` if none."""
    while (searching := start < stop).any():
        middle = (start + stop) // 2
        is_clear = searching & (paths.take(middle, mode="clip") & bit == 0)
        start = np.where(is_clear, middle + 1, start)
        stop = np.where(is_clear, stop, middle)
    return start
