"""Enrich recommendations with movie titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.joins import lookup_join
from reelkin.operators.ranking import collect_in_rank_order


def attach_titles(
    ranked: DataFrame, movies: DataFrame, key: str = "movie_id", strict: bool = False
) -> DataFrame:
    """Add the ``title`` of the movie in column ``key``.

    Missing titles are null. In ``strict`` mode they raise an error that includes the movie id.
    """
    titles = movies.select(F.col("movie_id").alias(key), "title")
    title = F.col("title")
    if strict:
        title = F.coalesce(
            title, F.raise_error(F.format_string("movie %d has no title", key))
        )
    joined = lookup_join(ranked, titles, key, "left", costly=True)
    return joined.select(*ranked.columns, title.alias("title"))


def collect_titles(recommendations: DataFrame) -> DataFrame:
    """Collect each user's ``movie_ids`` and ``titles`` in rank order."""
    return recommendations.groupBy("user_id").agg(
        collect_in_rank_order(F.col("movie_id")).alias("movie_ids"),
        collect_in_rank_order(F.col("title")).alias("titles"),
    )


def concat_titles(recommendations: DataFrame) -> DataFrame:
    """Concatenate each user's titles in rank order, comma-separated with a trailing comma.

    If a title is missing, ``titles`` is null and ``untitled_movie_id`` is the first such movie.
    """
    untitled_ids = F.filter("movie_ids", lambda _, i: F.col("titles")[i].isNull())
    user_titles = collect_titles(recommendations).withColumn(
        "untitled_movie_id", F.get(untitled_ids, 0)
    )
    concatenated = F.concat(F.array_join("titles", ","), F.lit(","))
    return user_titles.withColumn(
        "titles", F.when(F.isnull("untitled_movie_id"), concatenated)
    )


def untitled_movies(recommendations: DataFrame) -> DataFrame:
    """Return recommended movies that have no title, with the number of ``listings`` affected."""
    return (
        recommendations.filter("title IS NULL")
        .groupBy("movie_id")
        .agg(F.count("*").alias("listings"))
    )
