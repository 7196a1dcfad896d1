"""Baseline for evaluating factor models: a global mean plus user and movie biases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.joins import SkewAwareLookup
from reelkin.operators.ratings import RATING_KEY
from reelkin.workspace import checkpoint

_BIAS_ROW_BYTES = 24


def fit_biases(
    valid_ratings: DataFrame, sweeps: int = 10, shrinkage: float = 10.0
) -> DataFrame:
    """Return ``(side, id, rating_count, bias, global_mean)`` for every user and movie.

    Biases start at 0. Each sweep updates the movie biases and then the user biases, setting each
    to ``sum(residuals) / (rating_count + shrinkage)``.
    """
    if sweeps < 1:
        raise ValueError(f"sweeps must be at least 1, not {sweeps}")
    ratings = valid_ratings.select(*RATING_KEY, "rating")
    id_counts = [F.approx_count_distinct(key).alias(key) for key in RATING_KEY]
    stats = ratings.agg(F.avg("rating").alias("mean"), *id_counts).first()
    mean = F.lit(stats["mean"]).cast("double")
    residual = F.col("rating") - mean - F.col("bias")
    rating_count = F.count("*").alias("rating_count")
    bias = (F.sum(residual) / (F.count("*") + shrinkage)).alias("bias")

    with SkewAwareLookup(ratings, "user_id") as by_user, SkewAwareLookup(
        ratings, "movie_id"
    ) as by_movie:
        with_user_bias = ratings.withColumn("bias", F.lit(0.0))
        for _ in range(sweeps):
            movie_biases = with_user_bias.groupBy("movie_id").agg(rating_count, bias)
            with_movie_bias = by_movie.join(
                movie_biases, size=stats["movie_id"] * _BIAS_ROW_BYTES
            )
            user_biases = checkpoint(
                with_movie_bias.groupBy("user_id").agg(rating_count, bias)
            )
            with_user_bias = by_user.join(
                user_biases, size=stats["user_id"] * _BIAS_ROW_BYTES
            )
    user_biases = user_biases.selectExpr(
        "'user' AS side", "user_id AS id", "rating_count", "bias"
    )
    movie_biases = movie_biases.selectExpr(
        "'movie' AS side", "movie_id AS id", "rating_count", "bias"
    )
    return user_biases.unionByName(movie_biases).withColumn("global_mean", mean)
