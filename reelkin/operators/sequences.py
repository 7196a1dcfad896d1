"""Movie-to-movie user transitions, and how well the published neighbor lists predict them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.times import elapsed_micros
from reelkin.operators.indexing import with_previous
from reelkin.operators.joins import lookup_join
from reelkin.operators.links import ranked_links
from reelkin.operators.ranking import top_per_group
from reelkin.operators.ratings import LIKED_RATING
from reelkin.workspace import checkpoint, run_concurrently, materialize_scratch_table

SESSION_GAP = timedelta(minutes=30)


def watch_next(
    valid_ratings: DataFrame, k: int = 10, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return ``(movie_id, rank, next_id, users, share)`` for each movie's top ``k`` transitions.

    Only transitions within ``gap`` count, each once per user. ``share`` is the fraction of all
    transitions from the movie, including those outside the top ``k``.
    """
    same_session = elapsed_micros("left_at", "arrived_at") <= gap // timedelta(
        microseconds=1
    )
    transitions = checkpoint(
        _consecutive_rating_pairs(valid_ratings)
        .filter(same_session & F.expr("movie_id <> next_id"))
        .groupBy("movie_id", "next_id")
        .agg(F.count_distinct("user_id").alias("users"))
    )
    totals = transitions.groupBy("movie_id").agg(F.sum("users").alias("total"))
    top_transitions = top_per_group(
        transitions, ["movie_id"], [F.desc("users"), "next_id"], k
    )
    return top_transitions.join(totals, "movie_id").selectExpr(
        "movie_id", "rank", "next_id", "users", "users / total AS share"
    )


def list_hit_rate(current_ratings: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one row of metrics on how well published neighbors predict a user's next like.

    A pair of consecutive likes is ``covered`` if a document of the first movie has any link, and
    a hit if one links to a document of the second. Both sides are aggregated to movie pairs
    before the join.
    """
    likes = current_ratings.filter(F.col("rating") >= LIKED_RATING)
    movie_links = (
        ranked_links(documents, "movie_id")
        .filter("movie_id IS NOT NULL")
        .groupBy("movie_id", F.col("neighbor_movie_id").alias("next_id"))
        .agg(F.min("rank").alias("rank"))
    )
    pairs, recommendations = run_concurrently(
        current_ratings.sparkSession,
        lambda: materialize_scratch_table(
            _consecutive_rating_pairs(likes).groupBy("movie_id", "next_id").count()
        ),
        lambda: materialize_scratch_table(movie_links),
    )
    covered_movies = recommendations.selectExpr(
        "movie_id", "true AS is_covered"
    ).distinct()
    with_coverage = lookup_join(pairs, covered_movies, "movie_id", "left")
    totals = with_coverage.join(
        recommendations, ["movie_id", "next_id"], "left"
    ).selectExpr(
        "zeroifnull(sum(count)) AS pairs",
        "zeroifnull(sum(count) FILTER (WHERE is_covered)) AS covered",
        "zeroifnull(sum(count) FILTER (WHERE rank IS NOT NULL)) AS hits",
        "zeroifnull(sum(count / rank)) AS reciprocal_ranks",
    )
    return totals.selectExpr(
        "pairs",
        "covered",
        "hits",
        "try_divide(hits, pairs) AS hit_rate",
        "try_divide(hits, covered) AS covered_hit_rate",
        "try_divide(reciprocal_ranks, pairs) AS mean_reciprocal_rank",
    )


def _consecutive_rating_pairs(ratings: DataFrame) -> DataFrame:
    """Pair each user's consecutive timestamped ratings, ordered by time and then movie id."""
    sort_cols = ["user_id", "rated_at", "movie_id"]
    paired = with_previous(
        ratings.select(*sort_cols).filter("rated_at IS NOT NULL"), sort_cols
    )
    return paired.filter("previous.user_id = user_id").selectExpr(
        "user_id",
        "previous.movie_id AS movie_id",
        "movie_id AS next_id",
        "previous.rated_at AS left_at",
        "rated_at AS arrived_at",
    )
