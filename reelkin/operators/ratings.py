"""Transformations of the rating history, which contains duplicate, resent and updated ratings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.vectors import is_finite
from reelkin.operators.joins import lookup_join
from reelkin.operators.ranking import greatest_per_key
from reelkin.operators.tags import tag_set

RATING_KEY = ["user_id", "movie_id"]
LIKED_RATING = 4.0
# 2**14 registers give a standard error of about 0.8%. Small audiences are counted exactly.
_SKETCH_BITS = 14


def usable_ratings(ratings: DataFrame) -> DataFrame:
    """Filter to rows with non-null ids and a finite rating, without deduplicating."""
    with_ids = ratings.filter("user_id IS NOT NULL AND movie_id IS NOT NULL")
    return with_ids.filter(is_finite(F.col("rating")))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating per user and movie, breaking ties by highest rating."""
    valid_ratings = usable_ratings(ratings).select(*RATING_KEY, "rating", "rated_at")
    return greatest_per_key(valid_ratings, RATING_KEY, ["rated_at", "rating"])


def liked(latest_ratings: DataFrame) -> DataFrame:
    """Return the ``(user_id, movie_id)`` pairs rated at least ``LIKED_RATING``."""
    return latest_ratings.filter(F.col("rating") >= LIKED_RATING).select(*RATING_KEY)


def select_users(df: DataFrame, user_ids: Sequence[int] | None = None) -> DataFrame:
    """Select non-null ``user_id`` values, limited to ``user_ids`` if given. Duplicates are kept."""
    user_id = F.col("user_id")
    return df.select(user_id).filter(
        user_id.isNotNull() if user_ids is None else user_id.isin(*user_ids)
    )


def rater_counts(valid_ratings: DataFrame) -> DataFrame:
    """Count the distinct ``raters`` of each movie."""
    return valid_ratings.groupBy("movie_id").agg(
        F.count_distinct("user_id").alias("raters")
    )


def movie_stats(latest_ratings: DataFrame) -> DataFrame:
    """Compute the rater count, mean rating and like count for each movie."""
    return latest_ratings.groupBy("movie_id").agg(
        F.count("*").alias("raters"),
        F.avg("rating").alias("mean_rating"),
        F.count_if(F.col("rating") >= LIKED_RATING).alias("liked"),
    )


def explode_by_side(ratings: DataFrame) -> DataFrame:
    """Emit each row twice, adding ``(side, id)`` for its user and for its movie."""
    sides = F.stack(F.lit(2), F.lit("user"), "user_id", F.lit("movie"), "movie_id")
    return ratings.select(sides.alias("side", "id"), "*")


def counts_by_side(ratings: DataFrame, count_col: str = "rating_count") -> DataFrame:
    """Count rows per user and per movie."""
    user_counts, movie_counts = (
        ratings.groupBy(F.col(f"{side}_id").alias("id"))
        .count()
        .select(F.lit(side), "*")
        for side in ("user", "movie")
    )
    return user_counts.union(movie_counts).toDF("side", "id", count_col)


def get_rating_upserts(
    existing_ratings: DataFrame | None, documents: DataFrame
) -> DataFrame:
    """Return the ratings to upsert from valid ``documents``, with an ``action`` column.

    The latest document per key is ``'inserted'`` if the key is not in ``existing_ratings`` and
    ``'updated'`` if it was indexed after the stored ``rated_at``. Stale documents are ignored.
    """
    latest = greatest_per_key(documents, RATING_KEY, ["indexed_at", "rating"])
    incoming = latest.selectExpr(
        *RATING_KEY, "double(rating) AS rating", "indexed_at AS rated_at"
    )
    if existing_ratings is None:
        return incoming.withColumn("action", F.lit("inserted"))
    stored = existing_ratings.selectExpr(
        *RATING_KEY, "rated_at AS stored_at", "'updated' AS action"
    )
    upserts = incoming.join(stored, RATING_KEY, "left").filter(
        "stored_at IS NULL OR rated_at > stored_at"
    )
    return upserts.drop("stored_at").fillna({"action": "inserted"})


def estimate_tag_audience(catalog: DataFrame, valid_ratings: DataFrame) -> DataFrame:
    """Count rated movies and estimate distinct raters for each tag.

    Ratings are pre-aggregated into one HyperLogLog sketch per movie before the join with tags.
    """
    sketch = F.hll_sketch_agg("user_id", _SKETCH_BITS).alias("raters")
    movie_tags = catalog.filter("movie_id IS NOT NULL").select(
        "movie_id", F.explode(tag_set()).alias("tag")
    )
    joined = lookup_join(
        movie_tags.distinct(), valid_ratings.groupBy("movie_id").agg(sketch), "movie_id"
    )
    return joined.groupBy("tag").agg(
        F.count("*").alias("movie_count"),
        F.hll_sketch_estimate(F.hll_union_agg("raters")).alias("audience"),
    )
