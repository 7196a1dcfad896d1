"""Version history (SCD Type 2) of video metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.operators.indexing import with_previous
from reelkin.operators.joins import lookup_join
from reelkin.workspace import checkpoint

TRACKED_COLUMNS = ("title", "tags", "movie_id", "duration_s", "description")


def state() -> Column:
    """Return a hash of the tracked columns, used in their place when sorting crawls."""
    return F.unhex(F.sha2(F.to_json(F.struct(*TRACKED_COLUMNS)), 256)).alias("state")


def versions(snapshots: DataFrame) -> DataFrame:
    """Collapse an item's consecutive crawls with the same state into one version.

    Takes distinct ``(item_id, created_time, crawl_id, state)`` rows and returns
    ``(item_id, version, state, crawl_count, valid_from, valid_to)``. Crawls are range-partitioned
    for sorting, so no single task holds all rows of a frequently crawled video.
    """
    crawls = checkpoint(
        with_previous(snapshots, ["item_id", "created_time", "crawl_id"])
    )
    is_change = "NOT (previous.item_id <=> item_id AND previous.state <=> state)"
    version_starts = crawls.filter(is_change).selectExpr(
        "item_id", "state", "created_time AS valid_from", "idx AS first_crawl"
    )
    # In descending order, the previous row holds the next version.
    version_rows = checkpoint(with_previous(version_starts, [F.desc("first_crawl")]))
    end_offsets = crawls.groupBy("item_id").agg((F.max("idx") + 1).alias("end"))
    item_bounds = (
        version_rows.groupBy("item_id")
        .agg(F.max("idx").alias("oldest"))
        .join(end_offsets, "item_id")
    )
    next_version = F.when(F.expr("previous.item_id = item_id"), F.col("previous"))
    return lookup_join(version_rows, item_bounds, "item_id").select(
        "item_id",
        F.expr("int(oldest - idx + 1) AS version"),
        "state",
        (F.coalesce(next_version.first_crawl, "end") - F.col("first_crawl")).alias(
            "crawl_count"
        ),
        "valid_from",
        next_version.valid_from.alias("valid_to"),
    )
