"""Deduplicate raw crawls (one row per fetch) into the working catalog (one row per video)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.operators.ranking import greatest_per_key

# Sort key for deduplication: the greatest value identifies a video's latest crawl.
CRAWL_ORDER = ("save_date", "created_time", "crawl_id")
# Per-fetch crawler metadata, excluded from published output.
CRAWL_METADATA_COLUMNS = ("spider_name", "created_time", "save_date")


def has_tags() -> Column:
    """Return true for rows with a non-empty tag list, even if its elements are null or empty."""
    return F.coalesce(F.size("tags") > 0, F.lit(False))


def filter_tagged(crawls: DataFrame) -> DataFrame:
    """Keep the crawls that have a non-null ``item_id`` and at least one tag."""
    return crawls.filter(F.col("item_id").isNotNull() & has_tags())


def dedupe_items(crawls: DataFrame, key: str = "item_id") -> DataFrame:
    """Keep the latest crawl of each video."""
    return greatest_per_key(crawls, [key], CRAWL_ORDER)


def latest_items(crawls: DataFrame) -> DataFrame:
    """Return each video's latest tagged crawl, ignoring any newer untagged crawls."""
    return dedupe_items(filter_tagged(crawls))


def untagged_items(crawls: DataFrame) -> DataFrame:
    """Return the latest crawl of each never-tagged video. :func:`clean` excludes these videos."""
    flagged_crawls = crawls.filter("item_id IS NOT NULL").withColumn(
        "_tagged", has_tags()
    )
    deduped_crawls = greatest_per_key(
        flagged_crawls, ["item_id"], ["_tagged", *CRAWL_ORDER]
    )
    return deduped_crawls.filter("NOT _tagged").drop("_tagged")


def daily_items(crawls: DataFrame) -> DataFrame:
    """Return the latest tagged crawl per video and ``save_date``."""
    dated_crawls = filter_tagged(crawls).filter(F.col("save_date").isNotNull())
    return greatest_per_key(dated_crawls, ["save_date", "item_id"], CRAWL_ORDER[1:])


def project_catalog(items: DataFrame) -> DataFrame:
    """Drop the crawl metadata and replace ``item_id`` with a trailing ``id`` column."""
    return (
        items.drop("id")
        .withColumn("id", F.col("item_id"))
        .drop("item_id", *CRAWL_METADATA_COLUMNS)
    )


def clean(crawls: DataFrame) -> DataFrame:
    """Build the working catalog. Extra columns pass through unchanged."""
    return project_catalog(latest_items(crawls))


def sort_by_id(df: DataFrame) -> DataFrame:
    """Sort rows by ``id``, comparing strings by code point."""
    return df.orderBy("id")


def limit_catalog(catalog: DataFrame, size: int = 1000) -> DataFrame:
    """Return the first ``size`` videos in id order, as a deterministic subset for trial runs."""
    return sort_by_id(catalog).limit(size)


def filter_by_save_date(items: DataFrame, day: date | None = None) -> DataFrame:
    """Keep the rows whose ``save_date`` is ``day`` (default: today)."""
    return items.filter(
        F.col("save_date") == (F.current_date() if day is None else F.lit(day))
    )


def to_documents(catalog: DataFrame, *extra_columns: str, key: str = "id") -> DataFrame:
    """Return ``key``, ``extra_columns`` and each row serialized as a single-line JSON ``body``.

    Null fields are omitted from the body.
    """
    body = F.to_json(F.struct("*"), {"ignoreNullFields": "true"})
    return catalog.select(key, *extra_columns, body.alias("body"))


def build_drop_report(crawls: DataFrame) -> DataFrame:
    """Count the rows that cleaning keeps and drops, per day and crawler, split by drop reason."""
    group_keys = ["save_date", "spider_name"]
    drop_reason = F.when(F.col("item_id").isNull(), "no_id").when(
        ~has_tags(), "no_tags"
    )
    classified_crawls = crawls.select(
        *group_keys, drop_reason.otherwise("eligible").alias("fate")
    )
    retained_crawls = latest_items(crawls).select(
        *group_keys, F.lit("kept").alias("fate")
    )
    no_id_count, no_tags_count, eligible_count, kept_count = (
        F.count_if(F.col("fate") == status)
        for status in ("no_id", "no_tags", "eligible", "kept")
    )
    return (
        classified_crawls.unionByName(retained_crawls)
        .groupBy(*group_keys)
        .agg(
            (no_id_count + no_tags_count + eligible_count).alias("crawl_rows"),
            no_id_count.alias("no_id"),
            no_tags_count.alias("no_tags"),
            kept_count.alias("kept"),
            (eligible_count - kept_count).alias("superseded"),
        )
    )
