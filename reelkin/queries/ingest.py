"""Queries that load ratings and movies from CSV lines and JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.ratings import RATING_KEY
from reelkin.plans import ingest
from reelkin.queries import sql_terms as sql
from reelkin.queries.data_folder import DataFolder
from reelkin.sources.keyed_store import KeyedStore
from reelkin.sources.tables import read_table
from reelkin.workspace import resolve_output_folder


def read_movies_csv(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the movies CSV into a table with one title per movie."""
    lines_df = read_table(spark, data_dir, "movie_lines")
    return ingest.load_movies(
        lines_df, resolve_output_folder(spark, "movies", output_dir), strict
    )


READ_MOVIES_CSV_SQL = f"WITH {sql.MOVIES} SELECT * FROM movies"


def read_ratings_csv(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the ratings CSV into typed rows, flagging malformed lines."""
    lines_df = read_table(spark, data_dir, "rating_lines")
    return ingest.load_ratings(
        lines_df, resolve_output_folder(spark, "csv-ratings", output_dir), strict
    )


READ_RATINGS_CSV_SQL = f"""
WITH {sql.GOOD_RATING_LINES}
SELECT line_no, user_id, movie_id, rating, user_id IS NOT NULL AS good
FROM rating_lines LEFT JOIN good_lines USING (line_no)
"""


def extract_rating_documents(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Load rating documents into typed rows, reporting validation errors in ``problem``."""
    documents_df = read_table(spark, data_dir, "rating_docs")
    output_path = resolve_output_folder(spark, "json-ratings", output_dir)
    parsed_df = ingest.load_rating_documents(documents_df, output_path, strict)
    return parsed_df.select("doc_id", *RATING_KEY, "rating", "problem")


EXTRACT_RATING_DOCUMENTS_SQL = f"""
WITH {sql.DOCUMENTS}
SELECT doc_id, user_id, movie_id, rating, problem FROM valid_documents
UNION ALL
SELECT doc_id, NULL, NULL, NULL, problem FROM checked_documents WHERE problem IS NOT NULL
"""


def merge_rating_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert ratings from JSON documents into the current ratings table."""
    data = DataFolder(spark, data_dir)
    output_path = resolve_output_folder(spark, "merged-ratings", output_dir)
    ratings_store = KeyedStore(spark, f"{output_path}/current", RATING_KEY)
    ratings_store.upsert(data.current_ratings())
    quarantine_store = KeyedStore(spark, f"{output_path}/quarantine", ["doc_id"])
    return ingest.merge_documents(
        data.table("rating_docs"), ratings_store, quarantine_store
    )


MERGE_RATING_DOCUMENTS_SQL = f"""
WITH {sql.CURRENT_RATINGS}, {sql.DOCUMENTS},
offered AS (
    SELECT user_id, movie_id, rating::DOUBLE AS offer, indexed_at FROM valid_documents
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
        ORDER BY indexed_at DESC, rating DESC) = 1),
merged AS (
    SELECT *, CASE WHEN rating IS NULL THEN 'inserted'
                   WHEN offer IS NOT NULL AND coalesce(indexed_at > rated_at, true) THEN 'updated'
                   ELSE 'kept' END AS action
    FROM current_ratings FULL JOIN offered USING (user_id, movie_id))
SELECT user_id, movie_id, if(action = 'kept', rating, offer) AS rating,
       if(action = 'kept', rated_at, indexed_at) AS rated_at, action
FROM merged
"""


def reindex_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add dense 32-bit user and movie indexes to the ratings and write the ID mapping tables."""
    ratings_df = DataFolder(spark, data_dir).usable_ratings()
    return ingest.reindex(
        ratings_df, resolve_output_folder(spark, "rating-indexes", output_dir)
    )


REINDEX_RATINGS_SQL = f"""
WITH {sql.USABLE_RATINGS}
SELECT (dense_rank() OVER (ORDER BY user_id) - 1)::INT AS user_idx,
       (dense_rank() OVER (ORDER BY movie_id) - 1)::INT AS movie_idx, rating, user_id, movie_id
FROM usable
"""
