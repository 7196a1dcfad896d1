"""Exact cosine nearest neighbors for sparse vectors stored as ``(id, feature, weight)`` rows.

Joining on the feature would shuffle every pair of ids that share one. Instead, each side is hash
partitioned by id into blocks, and each pair of blocks forms a tile of a grid. A tile keeps its
query block and their running top k in memory. Candidate entries that share a feature with that
block are streamed in packed batches (parcels), so candidate blocks need not fit in memory and
fewer are needed.

A query with very many entries is sliced by feature across several blocks, and Spark aggregates
the partial sums.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.slots import explode_slots, hash_slot
from reelkin.functions.vectors import SCORE_SCALE, round_to_float32, round_score
from reelkin.operators.arrays import (
    index_in,
    to_scaled_scores,
    run_offsets,
    run_slices,
    spans,
    to_lists,
    to_matrix,
)
from reelkin.operators.joins import lookup_join
from reelkin.operators.parcels import to_parcels, unpack_parts
from reelkin.operators.ranking import rank_neighbors
from reelkin.operators.tiles import Batches, collect_table, stream_tiles
from reelkin.workspace import checkpoint, materialize_scratch_table

_PRODUCTS_PER_STEP = 2**17
# A dense bincount is faster than sorting up to this many array cells per product.
_DENSE_SPAN = 4
_MIN_BLOCK_ENTRIES = 2**15
# Each part is looked up against all features of a block; much smaller parts can't amortize that.
_PARTS_PER_BLOCK = 8
_WORD_BITS = 64


@dataclass(frozen=True)
class GridConfig:
    """Approximate limits on the products computed per tile and the entries per block."""

    tile_products: int = 2**28
    block_entries: int = 2**21


def sparse_neighbors(
    queries: DataFrame, candidates: DataFrame, k: int, grid: GridConfig = GridConfig()
) -> DataFrame:
    """Return ``(id, rank, neighbor_id, score, shared)`` for each query's top ``k`` candidates.

    Both inputs have one row per ``id`` and ``feature``. A neighbor must have features in common
    with the query, counted in ``shared``. Self-matches and zero vectors are excluded, and ties
    are broken by ascending id.
    """

    def score_tile(left: Batches, right: Batches) -> Batches:
        if (entries := collect_table(left)) is None:
            return
        block = _QueryBlock(entries)
        del entries
        top_k = _TopKAccumulator(len(block.ids), k)
        for part in unpack_parts(right):
            for sums in block.multiply(part, top_k.floor):
                is_sliced = block.is_sliced[np.asarray(sums["query"])]
                if is_sliced.any():
                    yield block.named(sums.filter(is_sliced))
                top_k.offer(sums.filter(~is_sliced))
        if top_k.settle():
            yield block.named(top_k.best)

    left, right, num_tiles = partition_into_tiles(queries, candidates, grid)
    id_type = queries.schema["id"].dataType.simpleString()
    schema = (
        f"id {id_type}, neighbor_id {id_type}, norms double, dot double, shared bigint"
    )
    sums = stream_tiles(score_tile, schema, num_tiles, left=left, right=right)
    pairs = (
        sums.repartition("id")
        .groupBy("id", "neighbor_id")
        .agg(round_score(F.sum("dot") / F.max("norms")), F.sum("shared"))
    )
    return rank_neighbors(pairs.toDF("id", "neighbor_id", "score", "shared"), k)


def partition_into_tiles(
    queries: DataFrame, candidates: DataFrame, grid: GridConfig
) -> tuple[DataFrame, DataFrame, int]:
    """Return query entries and packed candidate batches keyed by ``tile``, and the tile count."""
    left = _with_norms_and_slices(queries, grid)
    right = left if candidates is queries else _with_norms_and_slices(candidates, grid)
    num_products, left_count, right_count = (
        left.selectExpr("feature", "1 AS a", "0 AS b")
        .union(right.selectExpr("feature", "0 AS a", "1 AS b"))
        .groupBy("feature")
        .agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
        .selectExpr(
            *(f"zeroifnull(sum({term}))" for term in ("double(a) * b", "a", "b"))
        )
        .first()
    )
    cores = queries.sparkSession.sparkContext.defaultParallelism
    tasks = max(cores, num_products / grid.tile_products)
    min_rows = min(cores, left_count // _MIN_BLOCK_ENTRIES)
    rows = math.ceil(max(math.sqrt(tasks), min_rows, left_count / grid.block_entries))
    columns = max(1, round(tasks / rows))
    partitions = columns * math.ceil(
        max(cores, 2 * right_count / grid.block_entries) / columns
    )
    entries_per_part = max(_MIN_BLOCK_ENTRIES, left_count / rows / _PARTS_PER_BLOCK)
    parts = partitions * max(1, math.ceil(right_count / entries_per_part / partitions))

    slice_idx = hash_slot(F.col("slices"), "feature")
    assigned = left.withColumn("row", (hash_slot(rows, "id") + slice_idx) % rows)
    replicated = assigned.withColumn("column", explode_slots(columns))
    tiled = replicated.selectExpr(*left.columns, f"row * {columns} + column AS tile")

    matched = lookup_join(
        right,
        assigned.groupBy("feature").agg(_row_bitmask(rows).alias("rows")),
        "feature",
    )
    partitioned = (
        matched.withColumn("part", hash_slot(parts, "id").cast("int"))
        .repartitionById(
            partitions, ((F.col("part") + slice_idx) % partitions).cast("int")
        )
        .drop("slices")
        # Sort so each packed batch holds complete candidates and stores each id and norm once.
        .sortWithinPartitions("part", "id")
    )
    return (
        tiled,
        to_parcels(partitioned, partial(_with_tiles, columns=columns)),
        rows * columns,
    )


def _row_bitmask(rows: int) -> Column:
    """Aggregate ``row`` into a bitmask with one bit per grid row."""
    bit = f"shiftleft(1L, int(row % {_WORD_BITS}))"
    words = range(math.ceil(rows / _WORD_BITS))
    return F.array(
        *[F.expr(f"bit_or(if(row div {_WORD_BITS} = {n}, {bit}, 0L))") for n in words]
    )


def _with_tiles(entries: pa.RecordBatch, columns: int) -> pa.RecordBatch:
    """Decode the ``rows`` bitmask into ``tiles``, deriving the grid column from ``part``."""
    words = np.ascontiguousarray(to_matrix(entries["rows"]), dtype="<i8")
    entry_idx, row = np.nonzero(
        np.unpackbits(words.view(np.uint8), axis=1, bitorder="little")
    )
    tiles = (row * columns + np.asarray(entries["part"])[entry_idx] % columns).astype(
        np.int32
    )
    lengths = np.bincount(entry_idx, minlength=len(entries))
    return entries.drop_columns("rows").append_column("tiles", to_lists(tiles, lengths))


def _with_norms_and_slices(entries: DataFrame, grid: GridConfig) -> DataFrame:
    """Add each vector's L2 ``norm`` and required number of ``slices``, dropping zero vectors."""
    entries = checkpoint(
        entries.select("id", "feature", F.col("weight").cast("double"))
    )
    vector_stats = entries.groupBy("id").agg(
        round_to_float32(F.sqrt(F.sum(F.expr("weight * weight")))).alias("norm"),
        F.ceil(F.count("*") * 2 / grid.block_entries).alias("slices"),
    )
    return materialize_scratch_table(
        lookup_join(entries, vector_stats.filter("norm > 0"), "id")
    )


class _QueryBlock:
    """An inverted index from features to a tile's queries, which are numbered from 0."""

    def __init__(self, entries: pa.Table) -> None:
        self.ids = pc.unique(entries["id"])
        self._features = pc.unique(entries["feature"])
        query_idx = index_in(entries["id"], self.ids).astype(np.int32)
        self._norms, self.is_sliced = np.empty(len(self.ids)), np.empty(
            len(self.ids), dtype=bool
        )
        self._norms[query_idx] = entries["norm"]
        self.is_sliced[query_idx] = pc.greater(entries["slices"], 1)
        feature_idx = index_in(entries["feature"], self._features)
        order = np.argsort(feature_idx)
        self._starts = np.append(0, np.cumsum(np.bincount(feature_idx)))
        self._query = query_idx[order]
        self._weight = np.asarray(entries["weight"])[order]

    def multiply(self, candidates: pa.Table, min_scores: np.ndarray) -> Batches:
        """Yield dot products with complete ``candidates`` scoring near or above ``min_scores``."""
        ids = pc.unique(candidates["id"])
        candidate_idx = index_in(candidates["id"], ids)
        self_idx = index_in(ids, self.ids)
        candidate_norms = np.empty(len(ids))
        weights = np.asarray(candidates["weight"])
        candidate_norms[candidate_idx] = candidates["norm"]
        feature_idx = index_in(candidates["feature"], self._features)
        sizes = np.diff(self._starts)[feature_idx]
        order = np.argsort(candidate_idx)
        chunk_ids = np.cumsum(np.bincount(candidate_idx, sizes)) // _PRODUCTS_PER_STEP
        for chunk in run_slices(chunk_ids[candidate_idx[order]]):
            rows = order[chunk]
            postings = spans(self._starts[feature_idx[rows]], sizes[rows])
            cells = (
                np.repeat(candidate_idx[rows] * len(self.ids), sizes[rows])
                + self._query[postings]
            )
            products = np.repeat(weights[rows], sizes[rows]) * self._weight[postings]
            cells, dots, shared = _sum_by_cell(cells, products)
            neighbor_idx, query_idx = np.divmod(cells, len(self.ids))
            norms = self._norms[query_idx] * candidate_norms[neighbor_idx]
            meets_cutoff = dots / norms * SCORE_SCALE >= min_scores[query_idx] - 1
            keep = np.flatnonzero(meets_cutoff & (query_idx != self_idx[neighbor_idx]))
            yield pa.record_batch(
                [
                    query_idx[keep],
                    ids.take(neighbor_idx[keep]),
                    norms[keep],
                    dots[keep],
                    shared[keep],
                ],
                ["query", "neighbor_id", "norms", "dot", "shared"],
            )

    def named(self, sums: pa.RecordBatch) -> pa.RecordBatch:
        """Replace each query's local index with its ``id``."""
        return sums.set_column(0, "id", self.ids.take(sums["query"]))


class _TopKAccumulator:
    """Tracks each query's top ``k`` pairs (``best``) and its quantized k-th score (``floor``)."""

    def __init__(self, query_count: int, k: int) -> None:
        self.best: pa.RecordBatch | None = None
        self.floor = np.full(query_count, -np.inf)
        self._k = k
        self._last = np.zeros(query_count, dtype=np.int64)
        self._offers: list[pa.RecordBatch] = []
        self._offered = 0

    def offer(self, sums: pa.RecordBatch) -> None:
        """Buffer pairs that outscore their query's k-th match, or tie and have a lower id."""
        query_idx = np.asarray(sums["query"])
        scores = _quantize_scores(sums)
        qualifies = scores > self.floor[query_idx]
        is_tied = scores == self.floor[query_idx]
        if is_tied.any():
            kth_ids = self.best["neighbor_id"].take(self._last[query_idx[is_tied]])
            qualifies[is_tied] = pc.less(sums["neighbor_id"].filter(is_tied), kth_ids)
        self._offers.append(sums.filter(qualifies))
        self._offered += np.count_nonzero(qualifies)
        if 2 * self._offered > len(self.floor) * self._k:
            self.settle()

    def settle(self) -> bool:
        """Merge buffered pairs into the top k and return whether there are any results."""
        if self._offered:
            sums = pa.concat_batches(self._offers + ([self.best] if self.best else []))
            self.best, self._offers, self._offered = None, [], 0
            query_idx = np.asarray(sums["query"])
            scores = _quantize_scores(sums)
            neighbor_idx = index_in(
                sums["neighbor_id"], pc.unique(sums["neighbor_id"]).sort()
            )
            order = np.lexsort((neighbor_idx, -scores, query_idx))
            slots_left = self._k - 1 - run_offsets(query_idx[order])
            keep = order[slots_left >= 0]
            kth = np.flatnonzero(slots_left[slots_left >= 0] == 0)
            full = query_idx[keep[kth]]
            self.best, self.floor[full], self._last[full] = (
                sums.take(keep),
                scores[keep[kth]],
                kth,
            )
        return self.best is not None


def _quantize_scores(sums: pa.RecordBatch) -> np.ndarray:
    return to_scaled_scores(np.asarray(sums["dot"]) / np.asarray(sums["norms"]))


def _sum_by_cell(cells: np.ndarray, products: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct cells with the sum and count of their products."""
    offset = cells.min()
    if cells.max() - offset > _DENSE_SPAN * len(cells):
        cells, inverse, counts = np.unique(
            cells, return_inverse=True, return_counts=True
        )
        return cells, np.bincount(inverse, products), counts
    counts = np.bincount(cells - offset)
    nonempty = np.flatnonzero(counts)
    return (
        nonempty + offset,
        np.bincount(cells - offset, products)[nonempty],
        counts[nonempty],
    )
