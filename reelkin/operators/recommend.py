"""Top-k factor model recommendations, scored by exact dot product with ties broken by lowest id."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.models.factor_model import FactorModel
from reelkin.operators.joins import lookup_join
from reelkin.operators.ranking import explode_ranked
from reelkin.operators.ratings import rater_counts, select_users
from reelkin.operators.search import DOT, VectorSet, top_matches
from reelkin.workspace import run_concurrently

LIST_LENGTH = 10
PICK_COUNT = 5
DEFAULT_REQUESTED_COUNT = 20


def recommend_for_users(
    model: FactorModel,
    k: int | Column = LIST_LENGTH,
    seen: DataFrame | None = None,
    recall: float | None = None,
) -> DataFrame:
    """Return ``(user_id, recommendations)`` with each user's top ``k`` ``(movie_id, score)``.

    Movies that the user has rated may appear, unless their ``(user_id, movie_id)`` pairs are
    passed as ``seen``. Setting ``recall`` enables approximate search.
    """
    exclusions = (
        None if seen is None else seen.select("user_id", "movie_id").toDF("id", "group")
    )
    return _top_k_recommendations(
        model.users,
        "user_id",
        model.movies,
        "movie_id",
        k,
        exclusions=exclusions,
        recall=recall,
    )


def recommend_for_items(model: FactorModel, k: int = LIST_LENGTH) -> DataFrame:
    """Return ``(movie_id, recommendations)`` with each movie's top ``k`` ``(user_id, score)``."""
    return _top_k_recommendations(model.movies, "movie_id", model.users, "user_id", k)


def recommend_for_subset(
    model: FactorModel,
    users: DataFrame,
    k: int = LIST_LENGTH,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Recommend movies for each distinct ``user_id`` in ``users``, dropping unknown users."""
    return recommend_for_users(model.for_users(select_users(users).distinct()), k, seen)


def recommend_products(model: FactorModel, user_id: int, k: int) -> DataFrame:
    """Return one user's top ``k`` movies as ranked rows. Raise ``KeyError`` for an unknown user."""
    user = select_users(model.users, [user_id])
    if user.isEmpty():
        raise KeyError(f"the model has no factors for user {user_id}")
    return explode_recommendations(recommend_for_subset(model, user, k))


def explode_recommendations(df: DataFrame) -> DataFrame:
    """Explode ``recommendations`` into rows with a 1-based ``rank``."""
    return explode_ranked(df, "recommendations")


def recommend_for_requests(model: FactorModel, requests: DataFrame) -> DataFrame:
    """Return ``(request_id, user_id, status, recommendations)`` once per request.

    ``status`` is ``'unknown_user'``, ``'bad_count'`` or ``'ok'``; only ``'ok'`` rows have
    recommendations. The search runs once per user, with the largest count among their requests.
    """
    requested_count = F.coalesce("wanted", F.lit(DEFAULT_REQUESTED_COUNT)).alias(
        "wanted"
    )
    distinct_requests = requests.select(
        "request_id", "user_id", requested_count
    ).distinct()
    max_count = F.greatest(F.max("wanted"), F.lit(1)).alias("longest")
    subset_model = model.for_users(distinct_requests.groupBy("user_id").agg(max_count))
    user_recs = recommend_for_users(subset_model, F.col("longest"))
    known_users = subset_model.users.selectExpr("user_id", "true AS known").join(
        user_recs, "user_id", "left"
    )
    status = (
        F.when(F.isnull("known"), "unknown_user")
        .when(F.col("wanted") < 1, "bad_count")
        .otherwise("ok")
    )
    truncated_recs = F.slice(
        F.coalesce("recommendations", F.array()), 1, F.greatest("wanted", F.lit(0))
    )
    return lookup_join(distinct_requests, known_users, "user_id", "left").select(
        "request_id",
        "user_id",
        status.alias("status"),
        truncated_recs.alias("recommendations"),
    )


def with_popular_fallback(
    model: FactorModel, users: DataFrame, valid_ratings: DataFrame, k: int = PICK_COUNT
) -> DataFrame:
    """Return ranked recommendations, using the movies with the most raters for cold-start users."""
    model_recs = explode_recommendations(recommend_for_subset(model, users, k))
    most_rated = (
        rater_counts(valid_ratings).orderBy(F.desc("raters"), "movie_id").limit(k)
    )
    entry = F.struct((-F.col("raters")).alias("place"), "movie_id")
    top_movies = most_rated.agg(F.sort_array(F.collect_list(entry)))
    cold_start_users = (
        select_users(users).distinct().join(model.users, "user_id", "left_anti")
    )
    popular_recs = explode_recommendations(
        cold_start_users.withColumn("recommendations", top_movies.scalar())
    )
    return model_recs.withColumn("source", F.lit("model")).unionByName(
        popular_recs.drop("place").withColumn("source", F.lit("popular")),
        allowMissingColumns=True,
    )


def _top_k_recommendations(
    query_df: DataFrame,
    query_key: str,
    candidate_df: DataFrame,
    candidate_key: str,
    k: int | Column,
    **options: Any,
) -> DataFrame:
    queries, candidates = run_concurrently(
        query_df.sparkSession,
        lambda: VectorSet.of(query_df.withColumnRenamed(query_key, "id")),
        lambda: VectorSet.of(candidate_df.withColumnRenamed(candidate_key, "id")),
    )
    recommendations = F.col("matches").cast(
        f"array<struct<{candidate_key}: bigint, score: double>>"
    )
    matches = top_matches(queries, candidates, k, DOT, **options)
    return matches.select(
        F.col("id").alias(query_key), recommendations.alias("recommendations")
    )
