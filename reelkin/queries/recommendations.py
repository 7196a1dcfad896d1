"""Queries that generate recommendations from ratings and the saved rating model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.functions.vectors import is_nonzero
from reelkin.operators.co_rating import co_rated_neighbors
from reelkin.operators.neighbors import NEIGHBOR_COUNT
from reelkin.operators.ranking import explode_ranked
from reelkin.operators.recommend import (
    LIST_LENGTH,
    explode_recommendations,
    recommend_for_items,
    recommend_for_subset,
    recommend_for_users,
    with_popular_fallback,
)
from reelkin.operators.search import VectorSet, nearest_others
from reelkin.operators.sequences import watch_next
from reelkin.operators.titles import attach_titles, collect_titles
from reelkin.queries import sql_terms as sql
from reelkin.queries.data_folder import DataFolder
from reelkin.workspace import resolve_output_folder, write_table


def top_movies_for_all_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each user's top 10 movies as an array and return them as ranked rows."""
    recs_df = recommend_for_users(DataFolder(spark, data_dir).model())
    output_path = resolve_output_folder(spark, "user-lists", output_dir)
    return explode_recommendations(write_table(recs_df, output_path))


_TOP_TEN_SQL = "SELECT user_id, rank, movie_id, score FROM ranked WHERE rank <= 10"

TOP_MOVIES_FOR_ALL_USERS_SQL = f"WITH {sql.ranked_movies()} {_TOP_TEN_SQL}"


def top_users_for_all_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each movie's 10 highest-scoring users as an array and return them as ranked rows."""
    recs_df = recommend_for_items(DataFolder(spark, data_dir).model())
    output_path = resolve_output_folder(spark, "movie-lists", output_dir)
    return explode_recommendations(write_table(recs_df, output_path))


TOP_USERS_FOR_ALL_MOVIES_SQL = f"""
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, user_id)::INT AS rank,
       user_id, score
FROM (SELECT movie_id, user_id, {sql.dot("u.features", "m.features")} AS score
      FROM user_factors AS u, movie_factors AS m)
QUALIFY rank <= 10
"""


def top_unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 movies, excluding those they have already rated."""
    data = DataFolder(spark, data_dir)
    return explode_recommendations(
        recommend_for_users(data.model(), seen=data.table("ratings"))
    )


TOP_UNRATED_MOVIES_SQL = (
    f"WITH seen AS (SELECT * FROM ratings), {sql.RANKED_UNSEEN} {_TOP_TEN_SQL}"
)


def approx_top_movies(
    spark: SparkSession, data_dir: str, recall: float = 0.93
) -> DataFrame:
    """Return each user's approximate top 10 movies, probing only the best-matching index cells."""
    model = DataFolder(spark, data_dir).model()
    return explode_recommendations(recommend_for_users(model, recall=recall))


def title_lists_for_requested_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requesting user's top 10 movies as ordered arrays of IDs and titles."""
    data = DataFolder(spark, data_dir)
    recs_df = recommend_for_subset(data.model(), data.table("rec_requests"))
    return collect_titles(
        attach_titles(explode_recommendations(recs_df), data.movies())
    )


TITLE_LISTS_FOR_REQUESTED_USERS_SQL = f"""
WITH {sql.MOVIES}, {sql.RANKED_FOR_REQUESTERS}
SELECT user_id, list(movie_id ORDER BY rank) AS movie_ids, list(title ORDER BY rank) AS titles
FROM ranked LEFT JOIN movies USING (movie_id)
WHERE rank <= 10
GROUP BY user_id
"""


def picks_with_popular_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five movies per requesting user, using the most rated for cold-start users."""
    data = DataFolder(spark, data_dir)
    return with_popular_fallback(
        data.model(), data.table("rec_requests"), data.usable_ratings()
    )


PICKS_WITH_POPULAR_FALLBACK_SQL = f"""
WITH {sql.RATER_COUNTS}, {sql.RANKED_FOR_REQUESTERS},
chart AS (
    SELECT movie_id, row_number() OVER (ORDER BY raters DESC, movie_id)::INT AS rank
    FROM popularity),
strangers AS (SELECT user_id FROM rec_requests EXCEPT SELECT user_id FROM user_factors)
SELECT user_id, rank, movie_id, score, 'model' AS source FROM ranked WHERE rank <= 5
UNION ALL
SELECT user_id, rank, movie_id, NULL, 'popular' FROM strangers, chart
WHERE rank <= 5 AND user_id IS NOT NULL
"""


def similar_movies_by_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's 20 nearest neighbors by latent factor similarity, with their titles."""
    data = DataFolder(spark, data_dir)
    neighbors_df = _nearest_by_factors(
        data.table("movie_factors"), "movie_id", NEIGHBOR_COUNT
    )
    with_titles_df = attach_titles(neighbors_df, data.movies(), key="neighbor_id")
    return with_titles_df.withColumnRenamed("title", "neighbor_title")


SIMILAR_MOVIES_BY_FACTORS_SQL = f"""
WITH {sql.MOVIES}, factors AS (SELECT movie_id AS id, features AS v FROM movie_factors),
{sql.nearest("factors", "factors", 20)}
SELECT id AS movie_id, rank, neighbor_id, score, title AS neighbor_title
FROM nearest LEFT JOIN movies ON movies.movie_id = neighbor_id
"""


def approx_similar_users(
    spark: SparkSession, data_dir: str, recall: float = 0.9
) -> DataFrame:
    """Find each user's 10 approximate nearest neighbors by latent factor similarity."""
    user_factors_df = DataFolder(spark, data_dir).table("user_factors")
    return _nearest_by_factors(user_factors_df, "user_id", LIST_LENGTH, recall)


def co_rated_movie_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's 20 nearest neighbors by cosine similarity of ratings, without a model."""
    return co_rated_neighbors(
        DataFolder(spark, data_dir).current_ratings(), NEIGHBOR_COUNT
    )


CO_RATED_MOVIE_NEIGHBORS_SQL = f"""
WITH {sql.CURRENT_RATINGS},
cells AS (
    SELECT *, sqrt(sum(rating * rating) OVER (PARTITION BY movie_id))::FLOAT::DOUBLE AS norm
    FROM current_ratings QUALIFY norm > 0),
pairs AS (
    SELECT a.movie_id, b.movie_id AS neighbor_id, count(*) AS shared_raters,
           round(sum(a.rating * b.rating) / (a.norm * b.norm), 4) + 0.0 AS score
    FROM cells AS a JOIN cells AS b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.norm, b.norm)
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, neighbor_id)::INT AS rank,
       neighbor_id, score, shared_raters
FROM pairs
QUALIFY rank <= 20
"""


def _nearest_by_factors(
    factors_df: DataFrame, id_col: str, k: int, recall: float | None = None
) -> DataFrame:
    vectors = VectorSet.of(
        factors_df.filter(is_nonzero("features")).withColumnRenamed(id_col, "id")
    )
    return explode_ranked(nearest_others(vectors, k, recall=recall)).withColumnRenamed(
        "id", id_col
    )


def watch_next_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 movies that most often follow each movie within a user session."""
    return watch_next(DataFolder(spark, data_dir).usable_ratings())


WATCH_NEXT_MOVIES_SQL = f"""
WITH {sql.USABLE_RATINGS},
steps AS (
    SELECT user_id, movie_id, lead(movie_id) OVER in_order AS next_id,
           epoch_us(lead(rated_at) OVER in_order) - epoch_us(rated_at) AS gap
    FROM (SELECT DISTINCT user_id, movie_id, rated_at FROM usable WHERE rated_at IS NOT NULL)
    WINDOW in_order AS (PARTITION BY user_id ORDER BY rated_at, movie_id)),
moves AS (
    SELECT movie_id, next_id, count(DISTINCT user_id) AS users FROM steps
    WHERE movie_id <> next_id AND gap <= 1800e6 GROUP BY ALL)
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY users DESC, next_id)::INT AS rank,
       next_id, users, users / sum(users) OVER (PARTITION BY movie_id) AS share
FROM moves
QUALIFY rank <= 10
"""
