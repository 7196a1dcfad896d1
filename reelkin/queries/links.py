"""Queries that audit the published neighbor lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators import graph
from reelkin.operators.links import (
    compute_neighbor_churn,
    decode_entries,
    explain,
    compute_link_degrees,
    links,
    mutual_pairs,
    rescore_links,
)
from reelkin.operators.neighbors import NEIGHBOR_COUNT
from reelkin.operators.reports import most_watched
from reelkin.operators.search import VectorSet
from reelkin.operators.sequences import list_hit_rate
from reelkin.queries import sql_terms as sql
from reelkin.queries.data_folder import DataFolder
from reelkin.sources.tables import read_table


def decode_published_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored ``<id>-<score>`` entries into typed rows."""
    return decode_entries(read_table(spark, data_dir, "index_docs"))


DECODE_PUBLISHED_NEIGHBORS_SQL = f"""
WITH {sql.ENTRIES}
SELECT id, rank, neighbor_id, try_cast(substr(entry, length(neighbor_id) + 2) AS DOUBLE) AS score
FROM entries
"""


def explain_published_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published neighbor's title and the tags it shares with the source video."""
    return explain(read_table(spark, data_dir, "index_docs"))


EXPLAIN_PUBLISHED_NEIGHBORS_SQL = f"""
WITH {sql.LINKS}
SELECT links.id, neighbor_id, rank, b.title AS neighbor_title,
       coalesce(list_sort(list_distinct(list_intersect(a.tags, b.tags))), []) AS shared_tags
FROM links JOIN index_docs AS a ON a.id = links.id JOIN index_docs AS b ON b.id = neighbor_id
"""


def rescore_published_neighbors(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Rerank the published neighbors using another model's vectors, without a new search."""
    data = DataFolder(spark, data_dir)
    return rescore_links(
        data.table("index_docs"), VectorSet.of(data.checked_vectors(strict, output_dir))
    )


RESCORE_PUBLISHED_NEIGHBORS_SQL = f"""
WITH {sql.LINKS}, {sql.VECTORS},
scored AS (
    SELECT links.id, neighbor_id, {sql.dot("a.v", "b.v")} AS dot, {sql.norm("a.v")} AS norm,
           {sql.norm("b.v")} AS neighbor_norm, {sql.score("a.v", "b.v")} AS score
    FROM links JOIN vectors AS a ON a.id = links.id JOIN vectors AS b ON b.id = neighbor_id)
SELECT *, row_number() OVER (PARTITION BY id ORDER BY score DESC, neighbor_id)::INT AS rank
FROM scored
"""


def neighbor_list_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the neighbors that each published list would keep, drop and gain under a new model."""
    data = DataFolder(spark, data_dir)
    return compute_neighbor_churn(
        data.table("index_docs"), VectorSet.of(data.vectors()), NEIGHBOR_COUNT
    )


NEIGHBOR_LIST_CHURN_SQL = f"""
WITH {sql.ENTRIES}, {sql.VECTORS}, {sql.nearest("vectors", "vectors", 20)},
targets AS (
    SELECT id, was, rank IS NOT NULL AS stays
    FROM (SELECT DISTINCT id, neighbor_id, true AS was FROM entries)
    FULL JOIN nearest USING (id, neighbor_id))
SELECT id, (count(*) FILTER (was AND stays))::INT AS kept,
       (count(*) FILTER (was AND NOT stays))::INT AS dropped,
       (count(*) FILTER (was IS NULL AND stays))::INT AS gained
FROM (SELECT id FROM index_docs SEMI JOIN vectors USING (id)) LEFT JOIN targets USING (id)
GROUP BY id
"""


def neighbor_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each video's inbound, outbound and mutual links to find hubs and unreachable videos."""
    return compute_link_degrees(read_table(spark, data_dir, "index_docs"))


NEIGHBOR_EXPOSURE_SQL = f"""
WITH {sql.LINKS}
SELECT id, (SELECT count(*) FROM links WHERE links.id = doc.id) AS links_out,
       (SELECT count(*) FROM links WHERE neighbor_id = doc.id) AS links_in,
       (SELECT count(*) FROM links AS a JOIN links AS b
            ON a.id = b.neighbor_id AND b.id = a.neighbor_id WHERE a.id = doc.id) AS mutual
FROM index_docs AS doc
"""


def mutual_neighbor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the published videos into connected components of the mutual neighbor graph."""
    documents_df = read_table(spark, data_dir, "index_docs")
    return graph.connected_components(documents_df, mutual_pairs(links(documents_df)))


MUTUAL_NEIGHBOR_GROUPS_SQL = f"""
WITH RECURSIVE {sql.LINKS},
mutual AS (SELECT id, neighbor_id FROM links INTERSECT SELECT neighbor_id, id FROM links),
reachable AS (
    SELECT id, id AS other FROM index_docs
    UNION
    SELECT reachable.id, neighbor_id FROM reachable JOIN mutual ON mutual.id = other)
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY id
"""


def neighbor_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's PageRank in the neighbor graph."""
    documents_df = read_table(spark, data_dir, "index_docs")
    return graph.pagerank(documents_df, links(documents_df))


def hops_from_most_watched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path hop counts from the three most watched videos to all others."""
    documents_df = read_table(spark, data_dir, "index_docs")
    return graph.shortest_hop_counts(
        most_watched(documents_df, key="id"), documents_df, links(documents_df)
    )


def published_list_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure offline how often a user's next liked movie is a neighbor of the previous one."""
    data = DataFolder(spark, data_dir)
    return list_hit_rate(data.current_ratings(), data.table("index_docs"))


PUBLISHED_LIST_HIT_RATE_SQL = f"""
WITH {sql.CURRENT_RATINGS}, {sql.LINKS},
steps AS (
    SELECT movie_id, lead(movie_id) OVER in_order AS next_id
    FROM current_ratings WHERE rating >= 4 AND rated_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY rated_at, movie_id)
    QUALIFY next_id IS NOT NULL),
offers AS (
    SELECT a.movie_id, b.movie_id AS next_id, min(rank) AS rank
    FROM links JOIN index_docs AS a ON a.id = links.id JOIN index_docs AS b ON b.id = neighbor_id
    GROUP BY ALL)
SELECT count(*) AS pairs, count(*) FILTER (movie_id IN (SELECT movie_id FROM offers)) AS covered,
       count(rank) AS hits, count(rank) / nullif(count(*), 0) AS hit_rate,
       count(rank) / nullif(count(*) FILTER (movie_id IN (SELECT movie_id FROM offers)), 0)
           AS covered_hit_rate,
       coalesce(sum(1 / rank), 0) / nullif(count(*), 0) AS mean_reciprocal_rank
FROM steps LEFT JOIN offers USING (movie_id, next_id)
"""
