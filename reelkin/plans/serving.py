"""Jobs that serve recommendations with movie titles from a saved model and CSV files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.ratings import select_users
from reelkin.operators.recommend import (
    PICK_COUNT,
    recommend_for_requests,
    explode_recommendations,
    recommend_for_subset,
    recommend_products,
)
from reelkin.operators.titles import attach_titles, concat_titles, untitled_movies
from reelkin.sources.csv_files import (
    bad_lines,
    movie_titles,
    parse_movie_lines,
    parse_rating_lines,
    read_lines,
)
from reelkin.sources.model_folders import load_legacy_factors, load_model
from reelkin.workspace import checkpoint, run_concurrently, write_table


def recommend_titles(
    ratings_csv: str,
    movies_csv: str,
    model_path: str,
    users: DataFrame,
    output_dir: str,
    k: int = PICK_COUNT,
) -> DataFrame:
    """Return the top ``k`` titles as one string for each of ``users`` with a rating and factors.

    Writes the tables ``bad_rating_lines``, ``bad_movie_lines`` and ``untitled_movies``.
    """
    spark = users.sparkSession
    ratings, movies = run_concurrently(
        spark,
        lambda: checkpoint(parse_rating_lines(read_lines(spark, ratings_csv))),
        lambda: checkpoint(parse_movie_lines(read_lines(spark, movies_csv))),
    )
    users_with_ratings = (
        select_users(users).distinct().join(select_users(ratings).distinct(), "user_id")
    )
    recommendations = recommend_for_subset(
        load_model(spark, model_path), users_with_ratings, k
    )
    with_titles = checkpoint(
        attach_titles(explode_recommendations(recommendations), movie_titles(movies))
    )
    _write_reports(
        output_dir,
        bad_rating_lines=bad_lines(ratings),
        bad_movie_lines=bad_lines(movies),
        untitled_movies=untitled_movies(with_titles),
    )
    return concat_titles(with_titles)


def titled_products(
    movies_csv: str, legacy_model_path: str, requests: DataFrame, output_dir: str
) -> DataFrame:
    """Return ranked movies with titles and scores for each request, using a legacy-format model.

    Writes the tables ``rejected_requests``, ``bad_movie_lines`` and ``untitled_movies``.
    """
    spark = requests.sparkSession
    model = load_legacy_factors(spark, legacy_model_path)
    responses, movies = run_concurrently(
        spark,
        lambda: checkpoint(recommend_for_requests(model, requests)),
        lambda: checkpoint(parse_movie_lines(read_lines(spark, movies_csv))),
    )
    with_titles = attach_titles(
        explode_recommendations(responses), movie_titles(movies)
    )
    rejected = responses.filter("status <> 'ok'")
    _write_reports(
        output_dir,
        rejected_requests=rejected.selectExpr(
            "request_id", "user_id", "status AS reason"
        ),
        bad_movie_lines=bad_lines(movies),
        untitled_movies=untitled_movies(with_titles),
    )
    return with_titles.select(
        "request_id", "rank", "user_id", "movie_id", "title", "score"
    )


def recommend_products_for_user(
    spark: SparkSession, movies_csv: str, legacy_model_path: str, user_id: int, k: int
) -> DataFrame:
    """Return a user's top ``k`` ``(title, score)`` rows in rank order.

    Fails if the user is unknown or a title is missing.
    """
    ranked = recommend_products(
        load_legacy_factors(spark, legacy_model_path), user_id, k
    )
    movies = movie_titles(parse_movie_lines(read_lines(spark, movies_csv)))
    return (
        attach_titles(ranked, movies, strict=True)
        .orderBy("rank")
        .select("title", "score")
    )


def _write_reports(output_dir: str, **tables: DataFrame) -> None:
    writes = [
        partial(write_table, df, f"{output_dir}/{name}") for name, df in tables.items()
    ]
    run_concurrently(next(iter(tables.values())).sparkSession, *writes)
