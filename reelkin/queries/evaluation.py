"""Queries that evaluate the saved rating model and compute rating statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators import evaluation
from reelkin.operators.ratings import RATING_KEY, movie_stats, estimate_tag_audience
from reelkin.queries import sql_terms as sql
from reelkin.queries.data_folder import MODEL_CUTOFF, DataFolder


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the model's prediction to every rating whose user and movie both have factors."""
    data = DataFolder(spark, data_dir)
    return data.model().predict(
        data.table("ratings").select(*RATING_KEY, "rating", "rated_at")
    )


PREDICT_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating, rated_at, {sql.dot("u.features", "m.features")} AS prediction
FROM ratings JOIN user_factors AS u USING (user_id) JOIN movie_factors AS m USING (movie_id)
"""


def saved_model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's root mean squared error (RMSE) over the full rating history."""
    data = DataFolder(spark, data_dir)
    return evaluation.rmse(data.model(), data.usable_ratings())


SAVED_MODEL_RMSE_SQL = f"""
WITH {sql.PREDICTION_ERRORS}
SELECT count(miss) AS scored, count(*) - scored AS dropped, sqrt(avg(miss * miss)) AS rmse
FROM errors
"""


def error_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE per user activity bucket, since the most active users dominate overall RMSE."""
    data = DataFolder(spark, data_dir)
    return evaluation.error_by_activity(data.model(), data.usable_ratings())


ERROR_BY_USER_ACTIVITY_SQL = f"""
WITH {sql.PREDICTION_ERRORS},
bands AS (
    SELECT user_id, pow(2, floor(log2(count(*))))::BIGINT AS min_ratings FROM usable GROUP BY 1)
SELECT min_ratings, count(miss) AS scored, count(*) - scored AS dropped,
       sqrt(avg(miss * miss)) AS rmse
FROM errors JOIN bands USING (user_id)
GROUP BY min_ratings
"""


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users and movies with ratings but no factors, which retraining would add."""
    data = DataFolder(spark, data_dir)
    return evaluation.cold_starts(data.model(), data.usable_ratings())


COLD_START_REPORT_SQL = f"""
WITH {sql.USABLE_RATINGS}
SELECT 'user' AS side, user_id AS id, count(*) AS rating_count,
       count(m.features) AS with_known_other, min(rated_at) AS first_rated_at
FROM usable ANTI JOIN user_factors USING (user_id) LEFT JOIN movie_factors AS m USING (movie_id)
GROUP BY user_id
UNION ALL
SELECT 'movie', movie_id, count(*), count(u.features), min(rated_at)
FROM usable ANTI JOIN movie_factors USING (movie_id) LEFT JOIN user_factors AS u USING (user_id)
GROUP BY movie_id
"""


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's precision, recall and NDCG at 10 on likes after the training cutoff."""
    data = DataFolder(spark, data_dir)
    return evaluation.ranking_quality(data.model(), data.usable_ratings(), MODEL_CUTOFF)


RANKING_QUALITY_SQL = f"""
WITH {sql.USABLE_RATINGS},
seen AS (SELECT user_id, movie_id FROM usable WHERE rated_at < TIMESTAMPTZ '{MODEL_CUTOFF}'),
liked AS (
    SELECT user_id, movie_id FROM usable WHERE rated_at IS NOT NULL AND rating >= 4
    EXCEPT SELECT * FROM seen),
{sql.RANKED_UNSEEN},
assessed AS (
    SELECT user_id, count(*) AS relevant, count(rank) AS hits,
           coalesce(sum(1 / log2(rank + 1)), 0) AS gain
    FROM liked SEMI JOIN user_factors USING (user_id)
    LEFT JOIN (SELECT * FROM ranked WHERE rank <= 10) USING (user_id, movie_id)
    GROUP BY user_id)
SELECT user_id, relevant, hits, hits / 10 AS precision_at_10, hits / relevant AS recall_at_10,
       gain / list_sum(list_transform(range(least(10, relevant)), lambda r: 1 / log2(r + 2)))
           AS ndcg_at_10
FROM assessed
"""


def movie_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the top-10 lists that each movie appears in, alongside its number of raters."""
    data = DataFolder(spark, data_dir)
    return evaluation.movie_exposure(data.model(), data.usable_ratings())


MOVIE_EXPOSURE_SQL = f"""
WITH {sql.RATER_COUNTS}, {sql.ranked_movies()},
listed AS (
    SELECT movie_id, count(*) AS lists, min(rank) AS best_rank
    FROM ranked WHERE rank <= 10 GROUP BY ALL)
SELECT movie_id, coalesce(lists, 0) AS listed_for, best_rank, coalesce(raters, 0) AS raters
FROM movie_factors LEFT JOIN listed USING (movie_id) LEFT JOIN popularity USING (movie_id)
"""


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each movie's current ratings for display alongside recommendations."""
    data = DataFolder(spark, data_dir)
    stats_df = movie_stats(data.current_ratings()).join(
        data.movies(), "movie_id", "left"
    )
    return stats_df.select("movie_id", "title", "raters", "mean_rating", "liked")


MOVIE_RATING_STATS_SQL = f"""
WITH {sql.CURRENT_RATINGS}, {sql.MOVIES}
SELECT movie_id, title, count(*) AS raters, avg(rating) AS mean_rating,
       count(*) FILTER (rating >= 4) AS liked
FROM current_ratings LEFT JOIN movies USING (movie_id)
GROUP BY movie_id, title
"""


def approx_tag_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rated videos with each tag."""
    data = DataFolder(spark, data_dir)
    return estimate_tag_audience(data.catalog(), data.usable_ratings())
