"""Sharded candidate index and query routing."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.slots import hash_slot, slot_value
from reelkin.functions.vectors import l2_norm
from reelkin.operators.arrays import (
    chunk_slices,
    l2_norms_float32,
    spans,
    to_lists,
    to_matrix,
    to_vectors,
)
from reelkin.operators.indexing import dense_index
from reelkin.operators.joins import broadcast_if_small
from reelkin.operators.parcels import to_parcels, deserialize_parcels, unpack_batches
from reelkin.operators.search.kernel import (
    CandidateScreener,
    Shard,
    pair_endpoints_in_tile,
)
from reelkin.operators.search.space import (
    CHUNK_ROWS,
    Cells,
    Metric,
    directions,
    float32_error_bound,
    compute_sketches,
)
from reelkin.operators.search.vector_set import Sizing, VectorSet
from reelkin.operators.tiles import collect_table, collect_vectors, stream_tiles
from reelkin.workspace import checkpoint, checkpoint_with_metrics

# These two limits bound all data that a search collects to the driver or ships with its tasks.
MAX_CELLS = 4096
MAX_SAMPLE_VALUES = 2**24
_SAMPLE_PER_CELL = 24
# Comparing a score costs about as much as this many multiplications.
_PAIR_OVERHEAD = 60
# Each extra task needs its own copy of the shard. These minimums amortize that cost.
_MIN_TASK_WORK = 5 * 10**8
_MIN_TASK_QUERIES = 1024
_MAX_CANDIDATES_PER_QUERY = 16
_ROUTE_OVERHEAD_BYTES = 48


@dataclass(frozen=True)
class CellMetadata:
    """The cells of an index, with the radius and shard range of each."""

    cells: Cells
    radius: np.ndarray
    first_shard: np.ndarray
    main_shard: np.ndarray
    shard_count: np.ndarray

    def outlook(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute centroid scores and lags for raw query vectors."""
        return self.cells.outlook(
            compute_sketches(directions(vectors), self.cells.basis)
        )

    def home_shards(self, vectors: np.ndarray) -> np.ndarray:
        """Return the main shard of each query's best cell."""
        lags = (
            self.outlook(vectors[chunk])[1] for chunk in self.cells.steps(len(vectors))
        )
        return self.main_shard[np.concatenate([lag.argmin(axis=0) for lag in lags])]

    def lags(self, vectors: np.ndarray, cell: np.ndarray) -> np.ndarray:
        """Return the lag of each query's ``cell`` relative to its best cell."""
        lags = np.empty(len(vectors), dtype=np.float32)
        for chunk in self.cells.steps(len(vectors)):
            lags[chunk] = np.take_along_axis(
                self.outlook(vectors[chunk])[1], cell[None, chunk], 0
            )
        return lags

    def promising_shards(
        self, vectors: np.ndarray, floor: np.ndarray, max_lag: float
    ) -> pa.Array:
        """For each query, return the shards with a cell whose score upper bound meets its floor."""
        chunks = self.cells.steps(len(vectors))
        return pa.concat_arrays(
            [self._route(vectors[chunk], floor[chunk], max_lag) for chunk in chunks]
        )

    def _route(
        self, vectors: np.ndarray, floor: np.ndarray, max_lag: float
    ) -> pa.Array:
        metric = self.cells.metric
        centroid_scores, lag = self.outlook(vectors)
        max_norm = (l2_norms_float32(self.cells.centers) + self.radius).max()
        upper_bounds = self.cells.ceilings(
            centroid_scores, np.arange(len(self.radius)), self.radius
        )
        upper_bounds += float32_error_bound(vectors.shape[1]) * max_norm
        scale = 1.0 if metric.cosine else l2_norms_float32(vectors)
        may_match = upper_bounds * scale >= floor - metric.half_step
        cell, row = np.nonzero(may_match & ((lag <= max_lag) | (floor == -np.inf)))
        shards = spans(self.first_shard[cell], self.shard_count[cell])
        probe_mask = np.zeros((len(vectors), shards.max(initial=0) + 1), dtype=bool)
        probe_mask[np.repeat(row, self.shard_count[cell]), shards] = True
        return to_lists(np.nonzero(probe_mask)[1], probe_mask.sum(axis=1))


@dataclass(frozen=True)
class NormBands:
    """Shards ordered by descending L2 norm, for pruning dot products by Cauchy-Schwarz."""

    cells: Cells
    longest: np.ndarray

    def home_shards(self, vectors: np.ndarray) -> np.ndarray:
        """Return shard 0, which holds the largest-norm candidates, for every query."""
        return np.zeros(len(vectors), dtype=np.int64)

    def promising_shards(
        self, vectors: np.ndarray, floor: np.ndarray, max_lag: float
    ) -> pa.Array:
        """For each query, return the shards whose maximum norm could meet its floor."""
        norms = l2_norms_float32(vectors) * (1 + float32_error_bound(vectors.shape[1]))
        probe_mask = (
            np.outer(norms, self.longest)
            >= floor[:, None] - self.cells.metric.half_step
        )
        return to_lists(np.nonzero(probe_mask)[1], probe_mask.sum(axis=1))


@dataclass(frozen=True)
class RoutedQueries:
    """Queries with their target ``shards``, and the query count per shard."""

    rows: DataFrame
    demand: np.ndarray


@dataclass(frozen=True)
class CandidateIndex:
    """Candidates with their ``cell`` and ``shard`` assignments.

    A brute-force scan has one cell, one shard and no routing metadata (``atlas``).
    """

    candidates: VectorSet
    metric: Metric
    sizing: Sizing
    rows: DataFrame
    shards: int = 1
    atlas: CellMetadata | NormBands | None = None

    @classmethod
    def build(
        cls,
        candidates: VectorSet,
        query_count: int,
        metric: Metric,
        sizing: Sizing,
        exact: bool = True,
    ) -> CandidateIndex:
        """Partition the candidates into shards for a search with ``query_count`` queries.

        Candidates are ordered by cell and split into equal shards. This packs small cells together
        and splits skewed cells by hash, so every shard fits in a task. An exact dot product search
        partitions by norm instead, and a small exact search skips clustering.
        """
        capacity = sizing.held_rows(candidates.width, candidates.vector_bytes)
        cost = query_count * candidates.count * (candidates.width + _PAIR_OVERHEAD)
        is_small = candidates.count <= capacity and cost <= sizing.direct_work
        if not candidates.count or (exact and is_small):
            rows = candidates.rows.withColumns({"cell": F.lit(0), "shard": F.lit(0)})
            return cls(candidates, metric, sizing, rows)

        cells = _fit_cells(candidates, metric)
        clustered = candidates.rows.withColumn("place", _place(cells))
        clustered = checkpoint(clustered.select(*candidates.rows.columns, "place.*"))
        num_shards = math.ceil(candidates.count / capacity)
        shard_rows = math.ceil(candidates.count / num_shards)
        if exact and not metric.cosine:
            with_norms = clustered.withColumn("length", l2_norm("features")).drop(
                "distance"
            )
            ranked = dense_index(with_norms, [F.desc("length"), "id"])
            ranked = ranked.withColumn("shard", F.expr(f"idx div {shard_rows}"))
            max_norms = ranked.filter(F.col("idx") % shard_rows == 0).select(
                "shard", "length"
            )
            bands = NormBands(
                cells, np.array([norm for _, norm in sorted(max_norms.collect())])
            )
            return cls(
                candidates,
                metric,
                sizing,
                ranked.drop("length", "idx"),
                num_shards,
                bands,
            )

        size = np.zeros(len(cells.centers), dtype=np.int64)
        radius = np.zeros(len(cells.centers))
        for cell, *stats in (
            clustered.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
        ):
            size[cell], radius[cell] = stats

        start = np.cumsum(size) - size
        first = start // shard_rows
        last = (start + size - 1) // shard_rows
        main = np.minimum((start + size // 2) // shard_rows, num_shards - 1)
        metadata = CellMetadata(
            cells, radius, first, main, np.where(size > 0, last - first + 1, 0)
        )

        cell = F.col("cell")
        position = slot_value(start, cell) + hash_slot(slot_value(size, cell), "id")
        shard = F.call_function("div", position, F.lit(shard_rows))
        rows = clustered.withColumn("shard", shard).drop("distance")
        return cls(candidates, metric, sizing, rows, num_shards, metadata)

    def home_shard(self) -> Column:
        """Return a column with the first shard to probe for each query's ``features``."""
        return self._per_query(
            lambda metadata, vectors: pa.array(metadata.home_shards(vectors)), "bigint"
        )

    def promising_shards(self, max_lag: float) -> Column:
        """Return a column of the shards where a query's ``features`` may meet its ``floor``."""

        def compute_shards(metadata, vectors, floor):
            return metadata.promising_shards(vectors, floor, max_lag)

        return self._per_query(compute_shards, "array<bigint>", "floor")

    def lag(self) -> Column:
        """Return a column with the lag of ``cell`` relative to the best cell for ``features``."""

        def compute_lags(metadata, vectors, cell):
            return pa.array(metadata.lags(vectors, cell))

        return self._per_query(compute_lags, "float", "cell")

    def visit_only_shard(self, queries: DataFrame, count: int) -> RoutedQueries:
        """Route all ``count`` queries to the single shard."""
        return RoutedQueries(
            queries.withColumn("shards", F.array(F.lit(0))), np.array([count])
        )

    def visit(self, queries: DataFrame, shards: Column) -> RoutedQueries:
        """Route each query to its array of ``shards``."""
        rows = checkpoint(queries.withColumn("shards", shards)).filter(
            F.size("shards") > 0
        )
        probes = rows.select(F.explode("shards").alias("shard"))
        query_counts = np.zeros(self.shards, dtype=np.int64)
        for shard, count in probes.groupBy("shard").count().collect():
            query_counts[shard] = count
        return RoutedQueries(rows, query_counts)

    def visit_others(
        self, queries: DataFrame, floors: DataFrame, max_lag: float
    ) -> RoutedQueries:
        """Route each query to shards not yet in ``shards`` that may meet its ``to_beat`` score.

        In high dimensions, cell-level bounds are loose while pairwise sketch bounds are tight.
        An exact search therefore probes all unpruned shards with the much smaller sketches first,
        and routes a full query vector only to shards where its sketch found a potential match.
        """

        def update_floors(df: DataFrame) -> DataFrame:
            joined = df.join(floors, "id", "left")
            return joined.withColumn("floor", F.coalesce("to_beat", "floor")).drop(
                "to_beat"
            )

        if (
            self.atlas.cells.basis is None
            or not self.metric.cosine
            or max_lag < math.inf
        ):
            remaining_shards = F.array_except(self.promising_shards(max_lag), "shards")
            return self.visit(update_floors(queries), remaining_shards)

        def probe_shard(batch, shard, _):
            vectors = to_matrix(batch["features"])
            floor = np.asarray(batch["floor"]).copy()
            for chunk in chunk_slices(len(vectors), CHUNK_ROWS):
                for rows, _, _ in CandidateScreener(
                    shard, vectors[chunk], floor[chunk]
                ).contenders(math.inf):
                    floor[chunk][rows] = np.inf
            matched = batch.select(["id"]).filter(floor == np.inf)
            target_shard = pa.repeat(shard.table["goal"][0], len(matched))
            yield from matched.append_column("goal", target_shard).to_batches()

        sketch_index = self._sketched
        sketch_floor = F.col("to_beat") - float32_error_bound(self.candidates.width)
        query_sketches = self._as_sketches(queries)
        routed_sketches = sketch_index.visit_others(
            query_sketches, floors.withColumn("to_beat", sketch_floor), max_lag
        )
        hits = sketch_index.scan(
            routed_sketches,
            probe_shard,
            f"{queries.select('id').schema.toDDL()}, goal bigint",
        )
        target_shards = hits.groupBy("id").agg(F.collect_list("goal").alias("shards"))
        # Checkpoint the routes without the vectors, which are already stored with the queries.
        routes = self.visit(target_shards, F.col("shards"))
        return replace(
            routes, rows=update_floors(queries.drop("shards").join(routes.rows, "id"))
        )

    def for_pairs(
        self, queries: DataFrame, threshold: float, max_lag: float
    ) -> tuple[CandidateIndex, RoutedQueries]:
        """Return the pruned index and routed queries for a similarity join at ``threshold``.

        Few vectors have a close neighbor, so entire shards are loaded only as sketches. A full
        vector is loaded only if its sketch belongs to a candidate pair.
        """
        if self.atlas.cells.basis is None or not self.metric.cosine:
            return self, self.visit(queries, self.promising_shards(max_lag))

        sketch_index = self._sketched
        floor = threshold - float32_error_bound(self.candidates.width)
        query_sketches = self._as_sketches(queries).withColumn("floor", F.lit(floor))
        hits = sketch_index.scan(
            sketch_index.visit(query_sketches, sketch_index.promising_shards(max_lag)),
            lambda batch, shard, _: pair_endpoints_in_tile(
                batch, shard, floor, max_lag
            ),
            f"id {self.candidates.id_type}, goal bigint",
        )
        route_bytes = F.octet_length(F.col("id").cast("string")) + 8 * F.size("goals")
        endpoints, metrics = checkpoint_with_metrics(
            hits.groupBy("id").agg(
                F.collect_set("goal").alias("goals"),
                F.bool_or(F.isnull("goal")).alias("sought"),
            ),
            size=F.zeroifnull(F.sum(route_bytes + _ROUTE_OVERHEAD_BYTES)),
            sought=F.count_if("sought"),
        )
        routes = broadcast_if_small(
            endpoints.filter("size(goals) > 0").drop("sought"), metrics["size"]
        )
        candidate_ids = broadcast_if_small(
            endpoints.filter("sought").select("id"), metrics["size"]
        )
        matched_queries = queries.join(routes, "id").withColumnRenamed(
            "goals", "shards"
        )
        pruned_index = replace(
            self,
            candidates=replace(self.candidates, count=metrics["sought"]),
            rows=self.rows.join(candidate_ids, "id", "left_semi"),
        )
        return pruned_index, self.visit(matched_queries, F.col("shards"))

    def scan(
        self,
        routed_queries: RoutedQueries,
        search_fn: Callable[..., Iterator[pa.RecordBatch]],
        schema: str,
        exclusions: DataFrame | None = None,
        query_weight: float = 1.0,
    ) -> DataFrame:
        """Run ``search_fn(queries, shard, excluded)`` on each tile.

        Each task loads one copy of its shard and processes its queries one batch at a time.
        A hot shard is replicated across as many tiles as its query load requires.
        ``query_weight`` is the relative memory footprint of a query including its exclusions.
        """
        tile_counts = self._lanes(routed_queries.demand, query_weight)
        tile_offsets = np.cumsum(tile_counts) - tile_counts
        shard_col = F.col("shard")

        def assign_tile(shard: Column, id_hash: Column) -> Column:
            return slot_value(tile_offsets, shard) + F.pmod(
                id_hash, slot_value(tile_counts, shard)
            )

        first_tile = slot_value(tile_offsets, shard_col)
        tile_count = slot_value(tile_counts, shard_col)
        replica_tiles = F.explode(F.sequence(first_tile, first_tile + tile_count - 1))
        probed_rows = (
            self.rows.filter(tile_count > 0)
            .withColumn("tiles", F.array(shard_col))
            .drop("shard")
        )
        serialized = to_parcels(probed_rows).toDF("shard", "parcel")
        inputs = {
            "candidates": serialized.select(replica_tiles.alias("tile"), "parcel")
        }
        if exclusions is not None:
            tile = assign_tile(shard_col, F.xxhash64("id"))
            inputs["excluded"] = (
                exclusions.filter(tile_count > 0)
                .withColumn("tile", tile)
                .drop(shard_col)
            )
        tiles = F.zip_with(
            "shards", F.array_repeat(F.xxhash64("id"), F.size("shards")), assign_tile
        )
        inputs["queries"] = to_parcels(
            routed_queries.rows.withColumn("tiles", tiles).drop("shards")
        )
        metric = self.metric
        cells = self.atlas.cells if self.atlas else None
        vector_bytes = self.candidates.vector_bytes

        def search_tile(candidates, queries, excluded=()):
            batches = (
                batch
                for table in deserialize_parcels(candidates)
                for batch in table.to_batches()
            )
            if collected := collect_vectors(batches):
                # The search runs in NumPy, which cannot reuse memory retained by Arrow's pool.
                pa.default_memory_pool().release_unused()
                rows, matrix = collected
                shard = Shard(
                    rows.append_column("features", to_vectors(matrix)), metric, cells
                )
                excluded_pairs = collect_table(excluded)
                for batch in unpack_batches(queries, vector_bytes):
                    yield from search_fn(pa.table(batch), shard, excluded_pairs)

        return stream_tiles(
            search_tile, schema, max(1, int(tile_counts.sum())), **inputs
        )

    @cached_property
    def _sketched(self) -> CandidateIndex:
        """This index with vectors replaced by sketches, and each row's shard id in ``goal``."""
        cells = self.atlas.cells
        return replace(
            self,
            candidates=replace(self.candidates, width=cells.basis.shape[1] + 1),
            rows=self._as_sketches(self.rows).withColumn("goal", F.col("shard")),
            atlas=replace(self.atlas, cells=replace(cells, basis=None)),
        )

    def _as_sketches(self, rows: DataFrame) -> DataFrame:
        """Replace ``features`` with sketches.

        Runs in a separate stage because chained Python operators each occupy a worker.
        """

        def sketch_vectors(metadata, vectors):
            return to_vectors(
                compute_sketches(directions(vectors), metadata.cells.basis)
            )

        return checkpoint(
            rows.withColumn("features", self._per_query(sketch_vectors, "array<float>"))
        )

    def _lanes(self, query_counts: np.ndarray, query_weight: float) -> np.ndarray:
        """Compute tiles per shard: enough to fit in memory, and to use all cores if worthwhile."""
        dim = self.candidates.width
        total_queries = max(1, int(query_counts.sum()))
        cost = (
            total_queries
            * self.candidates.count
            // self.shards
            * (dim + _PAIR_OVERHEAD)
        )
        min_queries = self.candidates.count // self.shards // _MAX_CANDIDATES_PER_QUERY
        max_tasks = (
            min(
                cost // _MIN_TASK_WORK,
                total_queries // max(_MIN_TASK_QUERIES, min_queries),
            )
            + 1
        )
        num_tasks = min(self.sizing.tasks(self.rows.sparkSession), max_tasks)
        tiles_for_memory = np.ceil(
            query_counts * query_weight / self.sizing.tile_rows(dim)
        )
        tiles_for_parallelism = np.diff(
            np.rint(np.cumsum(query_counts) * num_tasks / total_queries), prepend=0
        )
        return np.maximum(tiles_for_memory, tiles_for_parallelism).astype(np.int64)

    def _per_query(
        self, func: Callable[..., pa.Array], return_type: str, *input_cols: str
    ) -> Column:
        metadata = self.atlas

        def apply_in_chunks(features: pa.Array, *extra_columns: pa.Array) -> pa.Array:
            columns = [to_matrix(features), *map(np.asarray, extra_columns)]
            chunks = chunk_slices(len(features), CHUNK_ROWS // 4)
            return pa.concat_arrays(
                [
                    func(metadata, *(column[chunk] for column in columns))
                    for chunk in chunks
                ]
            )

        return F.arrow_udf(apply_in_chunks, return_type)("features", *input_cols)


def sample_by_id(vectors: VectorSet, size: int) -> DataFrame:
    """Sample about ``size`` rows by id hash, so the result is independent of partitioning."""
    return vectors.rows.filter(
        hash_slot(max(1, vectors.count), F.lit("sample"), "id") < size
    )


def _fit_cells(candidates: VectorSet, metric: Metric) -> Cells:
    max_cells = min(
        MAX_CELLS, MAX_SAMPLE_VALUES // candidates.width // _SAMPLE_PER_CELL
    )
    # The highest dot products lie near cell boundaries, so large cells, whose interiors can be
    # pruned, work better for that metric than many small ones.
    target_cells = (
        math.isqrt(candidates.count) if metric.cosine else candidates.count // 4096
    )
    num_cells = max(2, min(max_cells, target_cells))
    sample = (
        sample_by_id(candidates, num_cells * _SAMPLE_PER_CELL)
        .select("features")
        .toArrow()
    )
    return Cells.learn(to_matrix(sample["features"]), num_cells, metric)


def _place(cells: Cells) -> Column:
    """Return a struct of the ``cell`` nearest ``features`` and the ``distance`` to its centroid."""

    def assign_cells(features: pa.Array) -> pa.Array:
        vectors = to_matrix(features)
        cell = np.empty(len(vectors), dtype=np.int64)
        distance = np.empty(len(vectors))
        for chunk in chunk_slices(len(vectors), CHUNK_ROWS // 4):
            sketches = compute_sketches(
                cells.metric.points(vectors[chunk]), cells.basis
            )
            cell[chunk] = cells.nearest(sketches)
            distance[chunk] = cells.distances(sketches, cell[chunk])
        return pa.record_batch({"cell": cell, "distance": distance}).to_struct_array()

    return F.arrow_udf(assign_cells, "cell bigint, distance double")("features")
