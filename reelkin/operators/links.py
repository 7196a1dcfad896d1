"""Operators that parse the neighbor lists of published documents into typed links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.entries import entry_score, entry_target
from reelkin.functions.vectors import round_score
from reelkin.operators.joins import lookup_join
from reelkin.operators.pairs import score_pairs
from reelkin.operators.ranking import rank_neighbors
from reelkin.operators.search import VectorSet, nearest_others
from reelkin.operators.tags import tag_set
from reelkin.workspace import ensure_parallelism


def decode_entries(documents: DataFrame) -> DataFrame:
    """Return one ``(id, rank, neighbor_id, score)`` row per non-null ``sim`` entry, as stored."""
    entries = documents.select("id", F.posexplode("sim").alias("place", "entry"))
    return entries.filter("entry IS NOT NULL").select(
        "id",
        (F.col("place") + 1).alias("rank"),
        entry_target("entry").alias("neighbor_id"),
        entry_score("entry").alias("score"),
    )


def links(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return distinct ``(id, *extra_cols, neighbor_id)``, excluding self and dangling links."""
    existing_ids = documents.select(F.col("id").alias("neighbor_id"))
    edges = _explode_distinct_targets(documents, *extra_cols).drop("rank")
    return lookup_join(edges, existing_ids, "neighbor_id", "left_semi").select(
        *edges.columns
    )


def ranked_links(documents: DataFrame, column: str) -> DataFrame:
    """Return each link with its first ``rank`` and ``column`` from its source and target."""
    targets = documents.selectExpr(
        "id AS neighbor_id", f"{column} AS neighbor_{column}"
    )
    return lookup_join(
        _explode_distinct_targets(documents, column), targets, "neighbor_id"
    )


def validate_neighbor_lists(documents: DataFrame, k: int) -> DataFrame:
    """Return ``(id, problem)`` with the first failed check of each top-``k`` list, or null."""
    existing_ids = documents.select(F.col("id").alias("neighbor_id"))
    dangling_links = lookup_join(
        _explode_distinct_targets(documents), existing_ids, "neighbor_id", "left_anti"
    )
    scores = F.transform("sim", entry_score).alias("scores")
    problem = (
        F.when(F.zeroifnull(F.array_size("targets")) < k, "short")
        .when(F.exists("scores", F.isnull), "unscored")
        .when(F.expr("array_contains(targets, id)"), "self")
        .when(F.expr("size(array_distinct(targets)) < size(targets)"), "repeat")
        .when(F.col("dangles"), "unknown")
        .when(F.expr("scores <> sort_array(scores, false)"), "order")
    )
    return (
        documents.select("id", _target_ids().alias("targets"), scores)
        .join(
            dangling_links.selectExpr("id", "true AS dangles").distinct(), "id", "left"
        )
        .select("id", problem.alias("problem"))
    )


def mirror_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each ``(id_a, id_b)`` row as ``(id, neighbor_id)`` in both directions, in one pass."""
    both_directions = F.array(
        F.struct(F.col("id_a").alias("id"), F.col("id_b").alias("neighbor_id")),
        F.struct(F.col("id_b").alias("id"), F.col("id_a").alias("neighbor_id")),
    )
    return pairs.select(F.inline(both_directions), *pairs.drop("id_a", "id_b").columns)


def canonicalize_pair(left_col: str, right_col: str) -> list[Column]:
    """Return the lower of two id columns as ``id_a`` and the higher as ``id_b``."""
    return [
        F.least(left_col, right_col).alias("id_a"),
        F.greatest(left_col, right_col).alias("id_b"),
    ]


def linked_pairs(directed_links: DataFrame) -> DataFrame:
    """Return ``(id_a, id_b, upward, downward)`` per linked pair, with a flag for each direction."""
    return directed_links.groupBy(*canonicalize_pair("id", "neighbor_id")).agg(
        F.bool_or(F.expr("id < neighbor_id")).alias("upward"),
        F.bool_or(F.expr("id > neighbor_id")).alias("downward"),
    )


def mutual_pairs(directed_links: DataFrame) -> DataFrame:
    """Return the ``(id_a, id_b)`` pairs that are linked in both directions."""
    return (
        linked_pairs(directed_links)
        .filter("upward AND downward")
        .select("id_a", "id_b")
    )


def compute_link_degrees(documents: DataFrame) -> DataFrame:
    """Compute each document's out-degree, in-degree and mutual link count."""
    edges = mirror_pairs(linked_pairs(links(documents)))
    degrees = edges.groupBy("id").agg(
        F.count_if(F.expr("if(id < neighbor_id, upward, downward)")).alias("links_out"),
        F.count_if(F.expr("if(id < neighbor_id, downward, upward)")).alias("links_in"),
        F.count_if(F.expr("upward AND downward")).alias("mutual"),
    )
    return documents.select("id").join(degrees, "id", "left").fillna(0)


def explain(documents: DataFrame) -> DataFrame:
    """Return each link with its first ``rank``, the neighbor's title and the shared tags."""
    tagged = documents.withColumn("tags", tag_set())
    neighbors = tagged.selectExpr(
        "id AS neighbor_id", "title AS neighbor_title", "tags AS theirs"
    )
    shared_tags = F.sort_array(F.array_intersect("tags", "theirs")).alias("shared_tags")
    joined = lookup_join(
        _explode_distinct_targets(tagged, "tags"), neighbors, "neighbor_id"
    )
    return joined.select("id", "neighbor_id", "rank", "neighbor_title", shared_tags)


def rescore_links(documents: DataFrame, vectors: VectorSet) -> DataFrame:
    """Score and rank the stored links using ``vectors``, dropping links missing either vector."""
    # MinHash: the more targets two lists share, the more likely their minimum hashes are equal.
    min_hash = F.array_min(
        F.transform(_target_ids(), lambda target: F.xxhash64(target))
    )
    pairs = links(documents, min_hash.alias("circle"))
    vectors_by_col = {"id": vectors, "neighbor_id": vectors}
    similarities = score_pairs(pairs, vectors_by_col, ["id"], circle="circle").drop(
        "circle"
    )
    scored = similarities.filter("cosine IS NOT NULL").withColumn(
        "score", round_score("cosine")
    )
    return rank_neighbors(scored).select(*scored.drop("cosine").columns, "rank")


def compute_neighbor_churn(
    documents: DataFrame, vectors: VectorSet, k: int
) -> DataFrame:
    """Count the neighbors each list would keep, drop and gain if rebuilt from ``vectors``."""
    old_ids = F.array_distinct(F.array_compact(F.coalesce(_target_ids(), F.array())))
    new_ids = F.coalesce("matches.neighbor_id", F.array())
    comparison = (
        documents.join(vectors.rows, "id", "left_semi")
        .join(nearest_others(vectors, k), "id", "left")
        .select("id", old_ids.alias("old"), new_ids.alias("new"))
    )
    return comparison.select(
        "id",
        F.size(F.array_intersect("old", "new")).alias("kept"),
        F.size(F.array_except("old", "new")).alias("dropped"),
        F.size(F.array_except("new", "old")).alias("gained"),
    )


def prune_entries(documents: DataFrame) -> DataFrame:
    """Drop null entries and those with no target in ``documents``, counting them in ``removed``."""
    existing_ids = documents.select(F.col("id").alias("neighbor_id"))
    neighbor_lists = ensure_parallelism(documents.select("id", "sim"), "id")
    entries = neighbor_lists.select(
        "id", F.explode(F.array_compact("sim")).alias("entry")
    )
    edges = entries.withColumn("neighbor_id", entry_target("entry"))
    dangling_links = lookup_join(edges, existing_ids, "neighbor_id", "left_anti")
    dangling_by_id = dangling_links.groupBy("id").agg(
        F.collect_set("entry").alias("_dead")
    )
    dangling_entries = F.coalesce("_dead", F.array())
    valid_entries = F.filter(
        "sim",
        lambda entry: entry.isNotNull() & ~F.array_contains(dangling_entries, entry),
    )
    pruned = documents.join(dangling_by_id, "id", "left").withColumn(
        "_kept", valid_entries
    )
    removed_count = F.coalesce(F.array_size("sim") - F.array_size("_kept"), F.lit(0))
    return pruned.withColumns({"removed": removed_count, "sim": F.col("_kept")}).drop(
        "_dead", "_kept"
    )


def _target_ids() -> Column:
    return F.transform("sim", entry_target)


def _explode_distinct_targets(
    documents: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Explode each document's distinct targets, excluding itself, ranked by first position."""
    target_lists = ensure_parallelism(documents, "id").select(
        "id", *extra_cols, _target_ids().alias("targets")
    )
    neighbor_ids = F.array_except("targets", F.array("id", F.lit(None)))
    rank = F.array_position("targets", F.col("neighbor_id")).cast("int")
    exploded = target_lists.withColumn("neighbor_id", F.explode(neighbor_ids))
    return exploded.withColumn("rank", rank).drop("targets")
