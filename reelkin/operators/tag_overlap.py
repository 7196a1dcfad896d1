"""Exact top-k nearest videos by Jaccard similarity of their tag sets.

A self-join on tag would be quadratic in the frequency of the most common tag. Instead, each set
is sorted by ascending tag frequency, and a pair is scored under its first shared tag. That score
depends only on each video's set size and suffix (the tags after the shared one). Videos with the
same size and suffix are interchangeable, so only the lowest ``k + 1`` ids are kept as candidates.
More frequent tags have shorter suffixes and therefore retain fewer candidates.

Scoring a pair under a later tag underestimates its similarity, so it never displaces a true
neighbor.

A shorter suffix also lowers the upper bound on similarity. Each video therefore searches its rare
tags first, then only the frequent tags that could still improve its top k.

Each (tag, video) posting holds only a few numbers. Tag sets are shuffled separately, once per task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkin.functions.slots import explode_slots, hash_slot
from reelkin.operators.arrays import chunk_slices, list_lengths, index_in, spans
from reelkin.operators.joins import SkewAwareLookup, lookup_join
from reelkin.operators.ranking import rank_neighbors, top_per_group
from reelkin.operators.tags import tag_set
from reelkin.operators.tiles import map_tiles
from reelkin.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    materialize_scratch_table,
)

_BLOCKS_PER_TILE = 16
_PAIRS_PER_STEP = 2**16
_FIRST_CEILING = 2 / 3
_FINDS_PER_TASK = 2**19
_FINDS_PER_BATCH = 2**16
_MEMBERS_PER_TASK = 2**19
_GRID_ROW_BYTES = 48


def overlap_neighbors(
    catalog: DataFrame, k: int = 20, block_rows: int = 16_384
) -> DataFrame:
    """Return ``(id, rank, neighbor_id, shared, overlap)`` for each video's top ``k`` neighbors.

    Each tag's videos and candidates are hash-partitioned into blocks of about ``block_rows``.
    """
    index = TagIndex(catalog, k, block_rows)
    upper_bound = (F.col("commoner") + 1) / F.col("size")
    first_pass = checkpoint(
        index.best(index.search(index.members.filter(upper_bound > _FIRST_CEILING)))
    )
    thresholds = first_pass.filter(F.col("rank") == k).selectExpr(
        "id", "overlap AS floor"
    )
    remaining = index.members.filter(upper_bound <= _FIRST_CEILING).join(
        thresholds, "id", "left"
    )
    second_pass = index.search(remaining.filter(upper_bound >= F.zeroifnull("floor")))
    return index.best(second_pass.unionByName(first_pass.drop("rank")))


class TagIndex:
    """Inverted index from shared tags to candidates, split into blocks that are hashed to tiles."""

    def __init__(self, catalog: DataFrame, k: int, block_rows: int) -> None:
        self._k = k
        members, num_partitions = _members(catalog)
        self.members = materialize_scratch_table(members)
        # Repartition first: the partial top-k sorts a whole partition, and a file split holds
        # millions of these rows.
        repartitioned = self.members.repartition(num_partitions, "id")
        group_keys = ["tag", "size", "rest"]
        self._candidates = checkpoint(
            top_per_group(repartitioned, group_keys, ["id"], k + 1)
        )
        self._grid, metrics = checkpoint_with_metrics(
            self._candidates.groupBy("tag", "holders").agg(
                F.ceil(F.col("holders") / block_rows).alias("lanes"),
                F.ceil(F.count("*") / block_rows).alias("parts"),
            ),
            placements=F.sum(F.expr("holders * parts")),
            tags=F.count("*"),
        )
        self._grid_bytes = metrics["tags"] * _GRID_ROW_BYTES
        replicated_count = metrics["placements"] or 0
        parallelism = catalog.sparkSession.sparkContext.defaultParallelism
        self._tiles = max(
            math.ceil(replicated_count / block_rows / _BLOCKS_PER_TILE), parallelism
        )
        self._merge_tasks = max(
            math.ceil(replicated_count * k / _FINDS_PER_TASK), parallelism
        )

    def search(self, members: DataFrame) -> DataFrame:
        """Return the top candidates for the given ``members`` within each block of their tag."""
        schema = "id string, neighbor_id string, shared int, overlap double"
        kernel = partial(_top_k_in_tile, k=self._k)
        return map_tiles(kernel, schema, self._tiles, **self.addressed(members))

    def best(self, matches: DataFrame) -> DataFrame:
        """Deduplicate ``matches`` and rank each video's top k, with bounded input per task."""
        pairs = (
            matches.repartition(self._merge_tasks, "id")
            .groupBy("id", "neighbor_id")
            .agg(F.max("shared").alias("shared"), F.max("overlap").alias("overlap"))
        )
        return rank_neighbors(pairs, self._k, by="overlap")

    def addressed(self, members: DataFrame) -> dict[str, DataFrame]:
        """Return a search's ``videos``, ``candidates`` and tag ``sets``, assigned to tiles."""
        lanes, parts = F.col("lanes"), F.col("parts")
        videos = self._placed(members, hash_slot(lanes, "id"), explode_slots(parts))
        candidates = self._placed(
            self._candidates, explode_slots(lanes), hash_slot(parts, "id")
        )
        tags_by_frequency = F.sort_array(F.collect_list(F.struct("commoner", "tag")))[
            "tag"
        ]
        sets = self.members.groupBy("id").agg(tags_by_frequency.alias("tags"))
        video_tiles = (
            videos.union(candidates)
            .groupBy("id")
            .agg(F.collect_set("tile").alias("tile"))
        )
        tiled_sets = sets.join(video_tiles, "id").withColumn("tile", F.explode("tile"))
        return {"videos": videos, "candidates": candidates, "sets": tiled_sets}

    def _placed(self, rows: DataFrame, lane: Column, part: Column) -> DataFrame:
        block = F.concat_ws(":", "lane", "part", "tag").alias("block")
        return (
            SkewAwareLookup(rows, "tag")
            .join(self._grid.drop("holders"), size=self._grid_bytes)
            .withColumn("lane", lane)
            .withColumn("part", part)
            .select(
                hash_slot(self._tiles, block).alias("tile"),
                block,
                "id",
                "size",
                "commoner",
            )
        )


def _members(catalog: DataFrame) -> tuple[DataFrame, int]:
    """Return one posting per video and shared tag, and the partition count for sorting them.

    Tags are encoded as numeric ids. ``commoner`` counts the video's more frequent tags, and
    ``rest`` is a 128-bit hash of them.
    """
    sets = catalog.select("id", tag_set().alias("tags"))
    postings = sets.select(
        "id", F.size("tags").alias("size"), F.explode("tags").alias("name")
    )
    shared_tags = (
        postings.groupBy("name")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    tag_ids = materialize_scratch_table(
        shared_tags.withColumn("tag", F.monotonically_increasing_id())
    )
    posting_count = tag_ids.agg(F.sum("holders")).first()[0] or 0
    parallelism = catalog.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(posting_count / _MEMBERS_PER_TASK), parallelism)
    repartitioned = lookup_join(postings, tag_ids, "name").repartition(
        num_partitions, "id"
    )
    running_window = Window.partitionBy("id").orderBy(F.desc("holders"), "tag")
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), "tag")).over(running_window)
        for seed in (1, 2)
    ]
    members = repartitioned.select(
        "tag",
        "holders",
        "id",
        "size",
        (F.row_number().over(running_window) - 1).alias("commoner"),
        F.struct(*hashes).alias("rest"),
    )
    return members, num_partitions


@dataclass(frozen=True)
class _TileSide:
    """Rows sorted by block and id. A row's more frequent tags come first in its video's tag set."""

    id: np.ndarray
    size: np.ndarray
    block_start: np.ndarray
    commoner: np.ndarray
    set_start: np.ndarray
    tags: np.ndarray

    @classmethod
    def encode(cls, rows: pa.Table, blocks: pa.Array, sets: pa.Table) -> _TileSide:
        rows = rows.sort_by([("block", "ascending"), ("id", "ascending")])
        lengths = list_lengths(sets["tags"])
        return cls(
            index_in(rows["id"], sets["id"].combine_chunks()),
            np.asarray(rows["size"], dtype=np.int64),
            np.searchsorted(
                index_in(rows["block"], blocks), np.arange(len(blocks) + 1)
            ),
            np.asarray(rows["commoner"], dtype=np.int64),
            np.cumsum(lengths) - lengths,
            np.asarray(pc.list_flatten(sets["tags"])),
        )

    def postings(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the more frequent tags of rows ``start:stop``, with row offsets from ``start``."""
        lengths = self.commoner[start:stop]
        tag_indices = spans(self.set_start[self.id[start:stop]], lengths)
        return self.tags[tag_indices], np.repeat(np.arange(stop - start), lengths)


def _top_k_in_tile(
    videos: pa.Table, candidates: pa.Table, sets: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    ids = sets["id"].combine_chunks()
    blocks = pc.unique(pa.concat_tables([videos, candidates])["block"]).sort()
    left, right = (
        _TileSide.encode(rows, blocks, sets) for rows in (videos, candidates)
    )
    steps = (
        top_k
        for block in range(len(blocks))
        for top_k in _top_k_in_block(left, right, block, k)
    )
    for results in _batch_results(steps):
        video, neighbor, shared, overlap = map(np.concatenate, zip(*results))
        columns = [
            ids.take(video),
            ids.take(neighbor),
            shared.astype(np.int32),
            overlap,
        ]
        yield pa.record_batch(columns, ["id", "neighbor_id", "shared", "overlap"])


def _batch_results(steps: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Buffer the results of consecutive steps and yield them in batches."""
    buffer, row_count = [], 0
    for result in steps:
        buffer.append(result)
        row_count += len(result[0])
        if row_count >= _FINDS_PER_BATCH:
            yield buffer
            buffer, row_count = [], 0
    if buffer:
        yield buffer


def _top_k_in_block(
    left: _TileSide, right: _TileSide, block: int, k: int
) -> Iterator[tuple]:
    left_start, left_stop = left.block_start[block : block + 2]
    columns = slice(*right.block_start[block : block + 2])
    width = columns.stop - columns.start
    if not width or left_start == left_stop:
        return
    right_tags, right_offsets = right.postings(columns.start, columns.stop)
    tag_order = np.argsort(right_tags)
    right_tags = right_tags[tag_order]
    right_offsets = right_offsets[tag_order]
    for part in chunk_slices(left_stop - left_start, _PAIRS_PER_STEP // width + 1):
        rows = slice(left_start + part.start, left_start + part.stop)
        left_tags, left_offsets = left.postings(rows.start, rows.stop)
        match_starts = np.searchsorted(right_tags, left_tags)
        match_counts = np.searchsorted(right_tags, left_tags, "right") - match_starts
        cells = (
            np.repeat(left_offsets * width, match_counts)
            + right_offsets[spans(match_starts, match_counts)]
        )
        shared = 1 + np.bincount(cells, minlength=(rows.stop - rows.start) * width)
        shared = shared.reshape(-1, width)
        overlap = shared / (left.size[rows, None] + right.size[columns] - shared)
        overlap[left.id[rows, None] == right.id[columns]] = 0
        top_k = _top_k_indices(overlap, k)
        yield left.id[rows][top_k[0]], right.id[columns][top_k[1]], shared[
            top_k
        ], overlap[top_k]


def _top_k_indices(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``k`` positive values, breaking ties by lowest column."""
    if values.shape[1] <= k:
        return np.nonzero(values)
    threshold = np.partition(values, -k, axis=1)[:, -k]
    row, column = np.divmod(
        np.flatnonzero(values >= threshold[:, None]), values.shape[1]
    )
    is_tied = values[row, column] == threshold[row]
    remaining_slots = k - np.bincount(row[~is_tied], minlength=len(values))
    ties_before = np.append(
        0, np.cumsum(np.bincount(row[is_tied], minlength=len(values)))
    )
    keep_mask = ~is_tied | (
        np.cumsum(is_tied) - ties_before[row] <= remaining_slots[row]
    )
    return row[keep_mask], column[keep_mask]
