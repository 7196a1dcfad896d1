"""Queries that run a streaming job over all available files and return its final result."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelkin.queries import sql_terms as sql
from reelkin.queries.data_folder import MODEL_CUTOFF, DataFolder
from reelkin.streaming.crawls import CatalogStream, DigestStream, NewVideoStream
from reelkin.streaming.model_refresh import ModelRefreshStream
from reelkin.streaming.ratings import (
    DailyRatingStream,
    PredictionErrorStream,
    RatingDocumentStream,
)
from reelkin.streaming.requests import FollowupStream, RequestStream
from reelkin.workspace import resolve_output_folder


def stream_catalog_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert crawl records into the cleaned catalog as files arrive."""
    crawl_source = DataFolder(spark, data_dir).feed("video_crawls")
    output_path = resolve_output_folder(spark, "catalog-stream", output_dir)
    return CatalogStream(spark, output_path, crawl_source).catch_up()


STREAM_CATALOG_UPSERT_SQL = f"""
WITH {sql.ITEMS} SELECT item_id AS id, {sql.VIDEO_FIELDS}, created_time, save_date FROM items
"""


def stream_daily_digest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each day's three most watched videos as crawl files arrive."""
    crawl_source = DataFolder(spark, data_dir).feed("video_crawls")
    return DigestStream(
        spark, resolve_output_folder(spark, "digest-stream", output_dir), crawl_source
    ).catch_up()


STREAM_DAILY_DIGEST_SQL = f"""
WITH {sql.DAILY_ITEMS}
SELECT save_date, row_number() OVER by_views::INT AS rank, item_id, watch, {sql.MESSAGE} AS message
FROM daily_items
WINDOW by_views AS (PARTITION BY save_date ORDER BY watch DESC NULLS LAST, item_id)
QUALIFY rank <= 3
"""


def stream_new_video_neighbors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find each new video's nearest published neighbors without waiting for a full batch run."""
    data = DataFolder(spark, data_dir)
    output_path = resolve_output_folder(spark, "new-video-stream", output_dir)
    tag_vectors_df = data.table("tag_vectors")
    documents_df = data.table("index_docs")
    return NewVideoStream(
        spark, output_path, data.feed("video_crawls"), tag_vectors_df, documents_df
    ).catch_up()


STREAM_NEW_VIDEO_NEIGHBORS_SQL = f"""
WITH {sql.EMBEDDED_ITEMS}, {sql.mean_tag_vectors("published", "index_docs")},
newcomers AS (SELECT * FROM embedded ANTI JOIN index_docs USING (id)),
{sql.nearest("newcomers", "published", 20)}
SELECT * FROM nearest
"""


def stream_rating_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming rating documents, keeping the latest for each user and movie pair."""
    document_source = DataFolder(spark, data_dir).feed("rating_docs")
    output_path = resolve_output_folder(spark, "document-stream", output_dir)
    return RatingDocumentStream(spark, output_path, document_source).catch_up()


STREAM_RATING_DOCUMENTS_SQL = f"""
WITH {sql.DOCUMENTS}
SELECT user_id, movie_id, rating, doc_id, indexed_at,
       count(*) OVER (PARTITION BY user_id, movie_id) AS versions
FROM valid_documents
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
    ORDER BY indexed_at DESC, rating DESC, doc_id DESC) = 1
"""


def stream_movie_daily_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count and average each movie's ratings per day, handling duplicates and late data."""
    rating_source = DataFolder(spark, data_dir).feed("ratings")
    output_path = resolve_output_folder(spark, "daily-rating-stream", output_dir)
    return DailyRatingStream(spark, output_path, rating_source).catch_up()


STREAM_MOVIE_DAILY_RATINGS_SQL = f"""
WITH {sql.USABLE_RATINGS},
given AS (
    SELECT user_id, movie_id, rating, rated_at, min(received_at) AS first_received
    FROM usable WHERE rated_at IS NOT NULL GROUP BY ALL)
SELECT movie_id, make_timestamp(epoch_us(rated_at))::DATE AS rated_on, count(*) AS rating_count,
       avg(rating) AS mean_rating,
       count(*) FILTER (epoch_us(first_received) - epoch_us(rated_at) > 86400e6) AS late_count
FROM given GROUP BY ALL
"""


def stream_prediction_error(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the saved model's error on incoming ratings to detect when it needs retraining."""
    data = DataFolder(spark, data_dir)
    output_path = resolve_output_folder(spark, "error-stream", output_dir)
    return PredictionErrorStream(
        spark, output_path, data.feed("ratings"), data.model()
    ).catch_up()


STREAM_PREDICTION_ERROR_SQL = f"""
WITH {sql.PREDICTION_ERRORS}
SELECT make_timestamp(epoch_us(received_at))::DATE AS received_on, count(miss) AS scored,
       count(*) - scored AS dropped, sqrt(avg(miss * miss)) AS rmse, avg(miss) AS mean_error
FROM errors GROUP BY received_on
"""


def stream_serve_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve each incoming recommendation request exactly once using the saved model."""
    data = DataFolder(spark, data_dir)
    output_path = resolve_output_folder(spark, "request-stream", output_dir)
    return RequestStream(
        spark, output_path, data.feed("rec_requests"), data.model()
    ).catch_up()


STREAM_SERVE_REQUESTS_SQL = f"""
WITH {sql.RANKED_FOR_REQUESTERS},
lists AS (SELECT user_id, list(movie_id ORDER BY rank) AS best FROM ranked GROUP BY ALL)
SELECT DISTINCT request_id, user_id,
       CASE WHEN features IS NULL THEN 'unknown_user' WHEN wanted < 1 THEN 'bad_count'
            ELSE 'ok' END AS status,
       if(status = 'ok', coalesce(best[1:coalesce(wanted, 20)], []), []) AS movie_ids
FROM rec_requests LEFT JOIN user_factors USING (user_id) LEFT JOIN lists USING (user_id)
"""


def stream_pick_followups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track whether users rate their recommended movies within an hour of the request."""
    data = DataFolder(spark, data_dir)
    output_path = resolve_output_folder(spark, "followup-stream", output_dir)
    request_source = data.feed("rec_requests")
    rating_source = data.feed("ratings")
    return FollowupStream(
        spark, output_path, request_source, rating_source, data.model()
    ).catch_up()


STREAM_PICK_FOLLOWUPS_SQL = f"""
WITH {sql.USABLE_RATINGS}, {sql.RANKED_FOR_REQUESTERS},
followed AS (
    SELECT DISTINCT request_id, user_id, movie_id FROM rec_requests JOIN usable USING (user_id)
    WHERE epoch_us(rated_at) - epoch_us(requested_at) BETWEEN 0 AND 3600e6)
SELECT request_id, user_id, count(*) AS rated_movies, count(*) FILTER (rank <= 5) AS served_hits
FROM followed LEFT JOIN ranked USING (user_id, movie_id)
GROUP BY ALL
"""


def stream_model_refresh(
    spark: SparkSession,
    data_dir: str,
    saved_at: datetime = MODEL_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the saved model with ratings after ``saved_at`` and return its latest version."""
    data = DataFolder(spark, data_dir)
    output_path = resolve_output_folder(spark, "model-stream", output_dir)
    job = ModelRefreshStream(
        spark, output_path, data.feed("ratings"), data.model(), saved_at
    )
    return job.catch_up()
