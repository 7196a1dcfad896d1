"""Recommend the videos most often linked from the documents of a user's liked movies.

Links are pre-aggregated into a candidate list per movie, and videos are shuffled as dense indexes.

A movie with many videos has a long candidate list, which would fan out to every user who likes it.
Each user needs only the head of such a list: a lower-ranked video can reach the top k only with
votes from another liked movie. That movie then supplies it as a candidate, and its votes from the
long list are added with a lookup join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.indexing import dense_index, resolve_index
from reelkin.operators.joins import SkewAwareLookup, lookup_join
from reelkin.operators.links import links
from reelkin.operators.ranking import (
    WINDOW_GROUP_LIMIT_THRESHOLD,
    greatest_per_key,
    collect_in_rank_order,
    top_per_group,
)
from reelkin.operators.ratings import RATING_KEY, liked
from reelkin.operators.recommend import LIST_LENGTH
from reelkin.workspace import checkpoint, checkpoint_with_count, run_concurrently

_CANDIDATE_BYTES = 48
_TYPICAL_CANDIDATE_COUNT = 50
_VOTE_COLUMNS = ["user_id", "offered_movie", "video", "votes", "because"]


def recommend_from_likes(
    ratings: DataFrame,
    documents: DataFrame,
    k: int = LIST_LENGTH,
    head_size: int = WINDOW_GROUP_LIMIT_THRESHOLD,
) -> DataFrame:
    """Return ``(user_id, rank, id, votes, because_id)`` for each user's top ``k`` videos.

    ``ratings`` holds the current ratings, and videos of movies the user has rated are excluded.
    ``because_id`` is the lowest id among the voting documents. Candidate lists longer than
    ``head_size`` are eligible for pruning.
    """
    ratings, videos = run_concurrently(
        ratings.sparkSession,
        lambda: checkpoint(ratings.select(*RATING_KEY, "rating")),
        lambda: dense_index(documents.select("id", "movie_id"), ["id"]),
    )
    candidates, candidate_count = checkpoint_with_count(
        _offers(links(documents), videos)
    )
    lengths = candidates.groupBy("movie_id").agg(F.count("*").alias("length"))
    long_lists, long_list_count = checkpoint_with_count(
        lengths.filter(F.col("length") > head_size)
    )

    def get_votes(likes: DataFrame) -> DataFrame:
        lookup = SkewAwareLookup(likes, "movie_id", fan_out=_TYPICAL_CANDIDATE_COUNT)
        return lookup.join(candidates, size=candidate_count * _CANDIDATE_BYTES).select(
            *_VOTE_COLUMNS
        )

    if long_list_count:
        pruned_likes = checkpoint(
            _longest_list_likes(ratings, videos, long_lists, k, head_size)
        )
        votes = get_votes(liked(ratings).join(pruned_likes, RATING_KEY, "left_anti"))
        totals = _sum_votes(
            votes.unionByName(_head_candidates(pruned_likes, candidates, head_size)),
            ratings,
        )
        totals = _with_longest_list_votes(totals, pruned_likes, candidates)
    else:
        totals = _sum_votes(get_votes(liked(ratings)), ratings)

    top_k = checkpoint(
        top_per_group(totals, ["user_id"], [F.desc("votes"), "video"], k)
    )
    resolved = resolve_index(top_k, videos, {"video": "id", "because": "because_id"})
    return resolved.select("user_id", "rank", "id", "votes", "because_id")


def _offers(links: DataFrame, videos: DataFrame) -> DataFrame:
    """Count each movie's links to videos outside that movie, keeping the lowest source index."""
    sources = videos.filter("movie_id IS NOT NULL")
    targets = videos.selectExpr(
        "id AS neighbor_id", "movie_id AS offered_movie", "idx AS video"
    )
    return (
        lookup_join(links.join(sources, "id"), targets, "neighbor_id")
        .filter("NOT offered_movie <=> movie_id")
        .groupBy("movie_id", "offered_movie", "video")
        .agg(F.count("*").alias("votes"), F.min("idx").alias("because"))
    )


def _sum_votes(votes: DataFrame, ratings: DataFrame) -> DataFrame:
    """Sum the votes per user and unrated video. The aggregation and anti-join share one shuffle."""
    # Fall back to the video index to avoid skew on the null key for videos without a movie.
    movie_key = F.coalesce("offered_movie", "video").alias("movie_id")
    totals = (
        votes.select("*", movie_key)
        .repartition(*RATING_KEY)
        .groupBy(*RATING_KEY, "offered_movie", "video")
        .agg(F.sum("votes").alias("votes"), F.min("because").alias("because"))
    )
    unrated = totals.join(ratings, RATING_KEY, "left").filter(
        "rating IS NULL OR offered_movie IS NULL"
    )
    return unrated.select("user_id", "video", "votes", "because")


def _longest_list_likes(
    ratings: DataFrame, videos: DataFrame, long_lists: DataFrame, k: int, head_size: int
) -> DataFrame:
    """Return each user's liked movie with the longest candidate list, if it can be pruned.

    ``depth`` is the number of top candidates needed to guarantee ``k`` unrated videos.
    """
    video_counts = videos.groupBy("movie_id").agg(F.count("*").alias("videos"))
    rated_videos = F.sum("videos").alias("rated")
    rated_counts = (
        lookup_join(ratings, video_counts, "movie_id")
        .groupBy("user_id")
        .agg(rated_videos)
    )
    long_list_likes = lookup_join(
        liked(ratings), long_lists.join(video_counts, "movie_id"), "movie_id"
    )
    longest = greatest_per_key(long_list_likes, ["user_id"], ["length", "movie_id"])
    depth = k + F.col("rated") - F.col("videos")
    return (
        longest.join(rated_counts, "user_id")
        .filter(depth <= head_size)
        .select(*RATING_KEY, depth.alias("depth"))
    )


def _head_candidates(
    pruned_likes: DataFrame, candidates: DataFrame, head_size: int
) -> DataFrame:
    """Return the top candidates of each pruned list with zero votes, to be looked up later."""
    top_candidates = top_per_group(
        candidates, ["movie_id"], [F.desc("votes"), "video"], head_size
    )
    entry = F.struct("offered_movie", "video")
    movie_lists = top_candidates.groupBy("movie_id").agg(
        collect_in_rank_order(entry).alias("head")
    )
    head_entries = F.inline(F.slice("head", 1, F.col("depth").cast("int")))
    user_lists = SkewAwareLookup(
        pruned_likes, "movie_id", fan_out=_TYPICAL_CANDIDATE_COUNT
    ).join(movie_lists)
    return user_lists.select(
        "user_id", head_entries, F.lit(0).alias("votes"), F.lit(None).alias("because")
    )


def _with_longest_list_votes(
    totals: DataFrame, pruned_likes: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Add to each total the video's votes from the liked movie whose list was pruned."""
    join_key = F.struct("movie_id", "video").alias("offer")
    extra_votes = candidates.select(
        join_key, F.col("votes").alias("more"), F.col("because").alias("also")
    )
    with_movie = lookup_join(totals, pruned_likes, "user_id", "left", costly=True)
    keyed_totals = with_movie.select(*totals.columns, join_key)
    return lookup_join(
        keyed_totals, extra_votes, "offer", "left", costly=True
    ).selectExpr(
        "user_id",
        "video",
        "votes + coalesce(more, 0) AS votes",
        "least(because, also) AS because",
    )
