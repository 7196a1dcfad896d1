"""Queries that clean, export and describe the video catalog."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.messages import DEFAULT_WORDING, Wording
from reelkin.operators import reports
from reelkin.operators.catalog import (
    clean,
    build_drop_report,
    filter_tagged,
    limit_catalog,
    to_documents,
)
from reelkin.operators.indexing import dense_index
from reelkin.operators.tags import vocabulary
from reelkin.plans.publishing import Announcer, export_json_lines
from reelkin.queries import sql_terms as sql
from reelkin.queries.data_folder import REPORT_DAY, DataFolder
from reelkin.sources.outbox import Outbox
from reelkin.sources.tables import read_catalog, read_table, table_path
from reelkin.workspace import resolve_output_folder, write_table


def clean_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned catalog: each video's latest tagged crawl, without crawl metadata."""
    crawls = read_catalog(spark, table_path(data_dir, "video_crawls"))
    return write_table(
        clean(crawls), resolve_output_folder(spark, "catalog", output_dir)
    )


CLEAN_CATALOG_SQL = (
    f"WITH {sql.ITEMS} SELECT {sql.VIDEO_FIELDS}, item_id AS id FROM items"
)


def trial_catalog(spark: SparkSession, data_dir: str, size: int = 1000) -> DataFrame:
    """Limit the cleaned catalog to its ``size`` lowest ids, so that trial runs are reproducible."""
    return limit_catalog(DataFolder(spark, data_dir).catalog(), size)


TRIAL_CATALOG_SQL = f"{CLEAN_CATALOG_SQL} ORDER BY id LIMIT 1000"


def catalog_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count kept and dropped crawl rows per day and crawler, to detect broken crawlers."""
    return build_drop_report(read_table(spark, data_dir, "video_crawls"))


CATALOG_DROP_REPORT_SQL = f"""
WITH {sql.ITEMS}
SELECT save_date, spider_name, count(*) AS crawl_rows,
       count(*) FILTER (item_id IS NULL) AS no_id,
       count(*) FILTER (item_id IS NOT NULL AND coalesce(len(tags), 0) = 0) AS no_tags,
       count(DISTINCT chosen) AS kept,
       crawl_rows - no_id - no_tags - kept AS superseded
FROM video_crawls LEFT JOIN (SELECT crawl_id AS chosen FROM items) ON crawl_id = chosen
GROUP BY save_date, spider_name
"""


def catalog_json_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cleaned catalog as JSON lines for bulk loading into a search index."""
    documents = to_documents(DataFolder(spark, data_dir).catalog(), "crawl_id")
    return export_json_lines(
        documents, resolve_output_folder(spark, "catalog-json", output_dir)
    )


def dense_item_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign catalog videos a dense zero-based index in id order, for jobs needing compact keys."""
    tagged = filter_tagged(read_table(spark, data_dir, "video_crawls"))
    return dense_index(tagged.select(F.col("item_id").alias("id")).distinct(), ["id"])


DENSE_ITEM_INDEX_SQL = f"""
WITH {sql.ITEMS} SELECT item_id AS id, row_number() OVER (ORDER BY item_id) - 1 AS idx FROM items
"""


def tag_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tags in the training data, and flag those present in the saved tag model."""
    data = DataFolder(spark, data_dir)
    return vocabulary(data.catalog(), data.table("tag_vectors"))


TAG_VOCABULARY_SQL = f"""
WITH {sql.ITEMS}
SELECT tag, count(*) AS occurrences, count(DISTINCT item_id) AS item_count,
       row_number() OVER (ORDER BY count(*) DESC, tag) - 1 AS idx,
       tag IN (SELECT tag FROM tag_vectors) AS in_model
FROM (SELECT item_id, unnest(tags) AS tag FROM items)
WHERE tag IS NOT NULL
GROUP BY tag
"""


def most_watched_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most watched videos per tag, for tag pages."""
    return reports.most_watched_per_tag(DataFolder(spark, data_dir).items())


MOST_WATCHED_PER_TAG_SQL = f"""
WITH {sql.ITEMS}
SELECT tag,
       row_number() OVER (PARTITION BY tag ORDER BY watch DESC NULLS LAST, item_id)::INT AS rank,
       item_id, title, watch
FROM (SELECT *, unnest(list_distinct(tags)) AS tag FROM items)
QUALIFY rank <= 3
"""


def daily_rising_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top three videos by views gained per day since their previous crawl."""
    return reports.rising_videos(read_table(spark, data_dir, "video_crawls"))


DAILY_RISING_VIDEOS_SQL = """
WITH changes AS (
    SELECT save_date, item_id, max(watch) - lag(max(watch)) OVER history AS gain,
           (save_date - lag(save_date) OVER history)::INT AS days
    FROM video_crawls
    WHERE item_id IS NOT NULL AND save_date IS NOT NULL AND len(tags) > 0 AND watch > 0
    GROUP BY save_date, item_id
    WINDOW history AS (PARTITION BY item_id ORDER BY save_date))
SELECT save_date,
       row_number() OVER (PARTITION BY save_date ORDER BY gain / days DESC, item_id)::INT AS rank,
       item_id, gain, days, gain / days AS gain_per_day
FROM changes WHERE days IS NOT NULL
QUALIFY rank <= 3
"""


def daily_digest(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    wording: Wording = DEFAULT_WORDING,
    output_dir: str | None = None,
) -> DataFrame:
    """Post a message with links to the three most watched videos stored on ``day``."""
    announcer = Announcer(
        Outbox(spark, resolve_output_folder(spark, "outbox", output_dir)), wording
    )
    return announcer.post_digest(DataFolder(spark, data_dir).items(), day)


DAILY_DIGEST_SQL = f"""
WITH {sql.ITEMS},
lines AS (
    SELECT 0 AS position, NULL AS item_id, NULL AS watch, 'Most watched today:' AS message
    UNION ALL
    SELECT row_number() OVER (ORDER BY watch DESC NULLS LAST, item_id)::INT AS place,
           item_id, watch, {sql.MESSAGE}
    FROM items WHERE save_date = DATE '{REPORT_DAY}'
    QUALIFY place <= 3)
SELECT *, (SELECT {sql.payload("list(message ORDER BY position)")} FROM lines) AS payload FROM lines
"""


def run_summary_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the summary messages for each completed run in the publishing log."""
    runs = reports.with_run_summary(
        read_table(spark, data_dir, "publish_runs").distinct()
    )
    return runs.select("run_id", "added", "minutes", "messages", "payload")


RUN_SUMMARY_MESSAGES_SQL = f"""
WITH runs AS (
    SELECT DISTINCT run_id, count_after - coalesce(count_before, 0) AS added,
           (epoch_us(ended_at) - epoch_us(started_at)) // 60000000 AS minutes
    FROM publish_runs WHERE ended_at IS NOT NULL AND count_after IS NOT NULL),
worded AS (
    SELECT *,
           ['Update finished', 'Videos added: ' || added, 'Minutes taken: ' || minutes] AS messages
    FROM runs)
SELECT *, {sql.payload("messages")} AS payload FROM worded
"""
