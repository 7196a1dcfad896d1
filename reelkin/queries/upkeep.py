"""Maintenance queries for the catalog and the published neighbor lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.history import TRACKED_COLUMNS
from reelkin.plans import upkeep
from reelkin.queries import sql_terms as sql
from reelkin.queries.data_folder import DataFolder
from reelkin.workspace import resolve_output_folder


def repair_published_lists_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all published lists and rebuild invalid ones, which daily runs may never revisit."""
    data = DataFolder(spark, data_dir)
    return upkeep.repair_lists(
        data.document_store(output_dir), data.table("tag_vectors")
    )


REPAIR_PUBLISHED_LISTS_JOB_SQL = f"""
WITH {sql.ENTRIES}, {sql.mean_tag_vectors("published", "index_docs")},
{sql.nearest("published", "published", 20)},
lists AS (SELECT id, list({sql.ENTRY} ORDER BY rank) AS fresh FROM nearest GROUP BY id),
scored AS (
    SELECT *, try_cast(substr(entry, length(neighbor_id) + 2) AS DOUBLE) AS score,
           score > lag(score) OVER (PARTITION BY id ORDER BY rank) AS rises,
           neighbor_id NOT IN (SELECT id FROM index_docs) AS dangles
    FROM entries),
audited AS (
    SELECT id, sim AS listed,
           CASE WHEN coalesce(len(sim), 0) < 20 THEN 'short'
                WHEN count(score) < len(sim) THEN 'unscored'
                WHEN bool_or(neighbor_id = id) THEN 'self'
                WHEN count(DISTINCT neighbor_id) < len(sim) THEN 'repeat'
                WHEN bool_or(dangles) THEN 'unknown'
                WHEN bool_or(rises) THEN 'order' END AS problem
    FROM index_docs LEFT JOIN scored USING (id) GROUP BY id, sim)
SELECT id, problem, problem IS NOT NULL AND coalesce({sql.norm("v")} > 0, false) AS rebuilt,
       if(rebuilt, coalesce(fresh, []), listed) AS sim
FROM audited LEFT JOIN published USING (id) LEFT JOIN lists USING (id)
"""


def catalog_history_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history per video, since the catalog keeps only the latest values."""
    crawls_df = DataFolder(spark, data_dir).table("video_crawls")
    return upkeep.update_history(
        crawls_df, resolve_output_folder(spark, "catalog-history", output_dir)
    )


_FIELDS = ", ".join(TRACKED_COLUMNS)

CATALOG_HISTORY_JOB_SQL = f"""
WITH crawls AS (
    SELECT DISTINCT item_id, crawl_id, created_time, {_FIELDS} FROM video_crawls
    WHERE item_id IS NOT NULL AND created_time IS NOT NULL AND len(tags) > 0),
marked AS (
    SELECT *, ({_FIELDS}) IS DISTINCT FROM lag(({_FIELDS})) OVER in_order AS changed FROM crawls
    WINDOW in_order AS (PARTITION BY item_id ORDER BY created_time, crawl_id)),
numbered AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY item_id ORDER BY created_time, crawl_id)::INT
              AS version
    FROM marked)
SELECT item_id, version, {_FIELDS}, count(*) AS crawl_count, min(created_time) AS valid_from,
       lead(valid_from) OVER (PARTITION BY item_id ORDER BY version) AS valid_to
FROM numbered GROUP BY item_id, version, {_FIELDS}
"""


def merge_tag_spellings_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map spelling variants to a canonical tag so the tag model learns one vector for them."""
    crawls_df = DataFolder(spark, data_dir).table("video_crawls")
    return upkeep.merge_tag_spellings(
        crawls_df, resolve_output_folder(spark, "merged-tags", output_dir)
    )
