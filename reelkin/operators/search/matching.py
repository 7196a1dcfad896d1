"""Top-k similarity search and similarity joins, either exact or calibrated to a target recall."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.vectors import fingerprint
from reelkin.operators.joins import SkewAwareLookup, lookup_join
from reelkin.operators.ranking import explode_ranked, top_per_group
from reelkin.operators.search.index import CandidateIndex, RoutedQueries, sample_by_id
from reelkin.operators.search.kernel import top_k_in_tile, pairs_in_tile
from reelkin.operators.search.space import ROUNDED_COSINE, Metric, float32_error_bound
from reelkin.operators.search.vector_set import DEFAULT_SIZING, Sizing, VectorSet
from reelkin.workspace import checkpoint, checkpoint_with_count, checkpoint_with_metrics

_TOP_K_SAMPLE_SIZE = 2048
_PAIR_SAMPLE_SIZE = 8192
_EXCLUSIONS_PER_QUERY_ROW = 32
_CUTOFF_OVERHEAD_BYTES = 96


def top_matches(
    queries: VectorSet,
    candidates: VectorSet,
    k: int | Column,
    metric: Metric = ROUNDED_COSINE,
    *,
    exclude_self: bool = False,
    exclusions: DataFrame | None = None,
    group: str = "id",
    recall: float | None = None,
    sizing: Sizing = DEFAULT_SIZING,
) -> DataFrame:
    """Return the top ``k`` candidates for each query, breaking ties by ascending id.

    Args:
        queries: The query vectors. Must be non-zero for cosine similarity.
        candidates: The vectors to search. Must be non-zero for cosine similarity.
        k: Matches per query, at least 1: an integer or an expression over the query rows.
        metric: The similarity metric.
        exclude_self: Exclude the candidate with the same id as the query.
        exclusions: Rows ``(id, group)``, each excluding a group of candidates for query ``id``.
        group: The candidate column that ``exclusions`` refer to.
        recall: Target recall for approximate search. Scores are still exact, and the number
            of matches per query is unchanged.
        sizing: Task size limits.

    Returns:
        ``(id, matches)`` for each query with a match, where ``matches`` is an array of
        ``(neighbor_id, score)`` sorted by descending score.
    """
    if exclude_self and (exclusions is not None or group != "id"):
        raise ValueError("exclude_self cannot be combined with exclusions")
    if isinstance(k, int) and k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    queries.common_width(candidates)
    probes = _build_probes(queries, -math.inf, F.lit(k).cast("int").alias("wanted"))
    group_cols = (
        [F.col(group).alias("group")] if exclude_self or exclusions is not None else []
    )
    candidates = replace(
        candidates, rows=candidates.rows.select("id", "features", *group_cols)
    )

    query_weight = 1.0
    if exclusions is not None:
        exclusions, count = checkpoint_with_count(
            exclusions.select("id", "group").dropna().distinct()
        )
        query_weight += count / max(1, queries.count) / _EXCLUSIONS_PER_QUERY_ROW
    if group == "id" and queries.count * candidates.count > sizing.untrimmed_pairs:
        candidates = _drop_excess_duplicates(
            candidates, _max_search_depth(probes, k, exclusions)
        )

    index = CandidateIndex.build(
        candidates, queries.count, metric, sizing, exact=recall is None
    )
    if exclusions is not None:
        exclusions = _assign_exclusions_to_shards(exclusions, index)
    search = _TopKSearch(index, exclude_self, exclusions, query_weight)
    radius = math.inf
    if recall is not None and candidates.count:
        sample = VectorSet.of(sample_by_id(probes, _TOP_K_SAMPLE_SIZE))
        ground_truth = explode_ranked(search.run(sample, radius))
        radius = _calibrate_search_radius(
            recall, index, sample, ground_truth, probes.count
        )
    return search.run(probes, radius)


def matcher(
    candidates: VectorSet,
    k: int,
    metric: Metric = ROUNDED_COSINE,
    sizing: Sizing = DEFAULT_SIZING,
) -> Callable[[VectorSet], DataFrame]:
    """Index the candidates once and return a reusable :func:`top_matches` search function."""
    projected = replace(candidates, rows=candidates.rows.select("id", "features"))
    pruned = _drop_excess_duplicates(projected, k)
    index = CandidateIndex.build(pruned, pruned.count, metric, sizing)
    search = _TopKSearch(index, exclude_self=False, exclusions=None, query_weight=1.0)

    def match(queries: VectorSet) -> DataFrame:
        queries.common_width(pruned)
        return search.run(
            _build_probes(queries, -math.inf, F.lit(k).alias("wanted")), math.inf
        )

    return match


def nearest_others(
    vectors: VectorSet,
    k: int,
    metric: Metric = ROUNDED_COSINE,
    *,
    recall: float | None = None,
    sizing: Sizing = DEFAULT_SIZING,
) -> DataFrame:
    """Return each vector's ``k`` nearest neighbors, excluding itself. See :func:`top_matches`."""
    return top_matches(
        vectors, vectors, k, metric, exclude_self=True, recall=recall, sizing=sizing
    )


def close_pairs(
    vectors: VectorSet,
    threshold: float,
    metric: Metric = ROUNDED_COSINE,
    *,
    recall: float | None = None,
    sizing: Sizing = DEFAULT_SIZING,
) -> DataFrame:
    """Return ``(id_a, id_b, score)`` once for each pair that scores at least ``threshold``.

    If ``recall`` is set, only about that fraction of the pairs is guaranteed to be found.
    Pairs of identical vectors are always included.
    """
    vectors = replace(vectors, rows=vectors.rows.select("id", "features"))
    index = CandidateIndex.build(
        vectors, vectors.count, metric, sizing, exact=recall is None
    )
    schema = f"id {vectors.id_type}, neighbor_id {vectors.id_type}, score double"

    def search(probes: VectorSet, radius: float) -> DataFrame:
        if index.shards == 1:
            pair_index = index
            routed = index.visit_only_shard(probes.rows, probes.count)
        else:
            pair_index, routed = index.for_pairs(probes.rows, threshold, radius)
        return pair_index.scan(
            routed,
            lambda tile, shard, _: pairs_in_tile(tile, shard, threshold, radius),
            schema,
        )

    probes, radius = _build_probes(vectors, threshold), math.inf
    if recall is not None and vectors.count:
        sample = VectorSet.of(sample_by_id(probes, _PAIR_SAMPLE_SIZE))
        radius = _calibrate_search_radius(
            recall, index, sample, search(sample, radius), probes.count
        )
    return search(probes, radius).toDF("id_a", "id_b", "score")


def neighborhoods(vectors: VectorSet, tile_size: int) -> tuple[DataFrame, int]:
    """Partition vectors by cosine similarity into tiles of about ``tile_size`` rows.

    Returns the rows ``(id, tile)`` and the number of tiles.
    """
    sizing = Sizing(held_bytes=tile_size * vectors.vector_bytes)
    index = CandidateIndex.build(vectors, 0, ROUNDED_COSINE, sizing)
    return index.rows.select("id", F.col("shard").alias("tile")), index.shards


@dataclass(frozen=True)
class _TopKSearch:
    index: CandidateIndex
    exclude_self: bool
    exclusions: DataFrame | None
    query_weight: float

    def run(self, probes: VectorSet, radius: float) -> DataFrame:
        """Search each query's home shard, then any other shards that could improve its top k."""
        index = self.index
        if index.shards == 1:
            routed = index.visit_only_shard(probes.rows, probes.count)
            return self._scan(routed, probes, radius).drop("wanted")

        home = index.visit(probes.rows, F.array(index.home_shard()))
        home_matches = checkpoint(self._scan(home, probes, radius))
        min_score = F.try_element_at(
            "matches", "wanted"
        ).score + index.metric.least_gain(radius)
        cutoffs = home_matches.select("id", min_score.alias("to_beat"))
        other_matches = self._scan(
            index.visit_others(home.rows, cutoffs, radius), probes, radius
        )

        partial_matches = home_matches.unionByName(other_matches).groupBy(
            "id", "wanted"
        )
        merged = partial_matches.agg(
            F.flatten(F.collect_list("matches")).alias("matches")
        )
        return merged.select(
            "id", top_k_matches(F.col("matches"), F.col("wanted")).alias("matches")
        )

    def _scan(
        self, routed: RoutedQueries, probes: VectorSet, radius: float
    ) -> DataFrame:
        exclude_self = self.exclude_self

        def search_tile(queries, shard, exclusions):
            if exclude_self:
                exclusions = pa.table({"id": queries["id"], "group": queries["id"]})
            return top_k_in_tile(queries, shard, exclusions, radius)

        match_type = (
            f"struct<neighbor_id: {self.index.candidates.id_type}, score: double>"
        )
        schema = f"id {probes.id_type}, wanted int, matches array<{match_type}>"
        return self.index.scan(
            routed, search_tile, schema, self.exclusions, self.query_weight
        )


def top_k_matches(matches: Column, k: Column | int) -> Column:
    """Sort an array of ``(neighbor_id, score)`` by descending score, then id, and keep ``k``."""
    sortable = F.transform(
        matches, lambda m: F.struct((-m.score).alias("loss"), m.alias("match"))
    )
    return F.slice(F.sort_array(sortable).match, 1, k)


def _build_probes(
    queries: VectorSet, min_score: float, *extra_cols: Column
) -> VectorSet:
    df = queries.rows.select(
        "id", "features", F.lit(float(min_score)).alias("floor"), *extra_cols
    )
    return replace(queries, rows=df)


def _max_search_depth(
    probes: VectorSet, k: int | Column, exclusions: DataFrame | None
) -> int:
    """Return the maximum rank any query may need to get ``k`` matches after exclusions."""
    max_k = k if isinstance(k, int) else probes.rows.agg(F.max("wanted")).first()[0]
    if exclusions is None:
        return max_k + 1
    return max_k + (
        exclusions.groupBy("id").count().agg(F.max("count")).first()[0] or 0
    )


def _drop_excess_duplicates(candidates: VectorSet, depth: int) -> VectorSet:
    """Keep the lowest ``depth`` ids per distinct vector, as the rest always lose the tie-break.

    Only ids and fingerprints are shuffled to find the cutoff id of each oversized group.
    """
    hashed = candidates.rows.withColumn("_hash", F.struct(*fingerprint("features")))
    ranked = top_per_group(hashed.select("_hash", "id"), ["_hash"], ["id"], depth + 1)
    cutoffs, metrics = checkpoint_with_metrics(
        ranked.filter(F.col("rank") > depth).selectExpr("_hash", "id AS _cut"),
        size=F.sum(
            F.octet_length(F.col("_cut").cast("string")) + _CUTOFF_OVERHEAD_BYTES
        ),
    )
    if not metrics["size"]:
        return candidates
    joined = SkewAwareLookup(hashed, "_hash").join(cutoffs, "left", metrics["size"])
    return VectorSet.of(
        joined.filter("(id >= _cut) IS NOT TRUE").select(*candidates.rows.columns)
    )


def _assign_exclusions_to_shards(
    exclusions: DataFrame, index: CandidateIndex
) -> DataFrame:
    """Route each exclusion to the shards that contain a candidate in its group."""
    if index.shards == 1:
        return exclusions.withColumn("shard", F.lit(0))
    group_shards = index.rows.groupBy("group").agg(
        F.collect_set("shard").alias("shard")
    )
    return lookup_join(exclusions, group_shards, "group").withColumn(
        "shard", F.explode("shard")
    )


def _calibrate_search_radius(
    recall: float,
    index: CandidateIndex,
    sample: VectorSet,
    ground_truth: DataFrame,
    query_count: int,
) -> float:
    """Return the search radius (maximum cell lag) that achieves ``recall`` on the sample.

    The target is raised by three standard errors for a sample from ``query_count`` queries. If
    the sample has too few matches to support that margin, the radius is infinite.
    """
    cells = index.rows.select(F.col("id").alias("neighbor_id"), "cell")
    cell_counts = ground_truth.join(cells, "neighbor_id").groupBy("id", "cell").count()
    with_vectors = cell_counts.join(sample.rows, "id")
    lags = checkpoint(with_vectors.select("id", "count", index.lag().alias("lag")))
    num_matched = lags.select("id").distinct().count()
    variance = recall * (1 - recall) * (1 - sample.count / max(1, query_count))
    quantile = recall + 3 * math.sqrt(variance / num_matched) if num_matched else 1.0
    if quantile >= 1:
        return math.inf
    lag = lags.agg(F.percentile("lag", quantile, F.col("count"))).first()[0]
    return lag + 4 * float32_error_bound(sample.width)
