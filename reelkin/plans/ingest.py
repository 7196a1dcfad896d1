"""Jobs that ingest raw ratings and movies into typed tables and quarantine malformed records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.indexing import as_int32, dense_index
from reelkin.operators.joins import lookup_join_all
from reelkin.operators.ratings import RATING_KEY, get_rating_upserts
from reelkin.sources.csv_files import (
    bad_lines,
    movie_titles,
    parse_movie_lines,
    parse_rating_lines,
)
from reelkin.sources.keyed_store import KeyedStore
from reelkin.sources.rating_documents import (
    extract_ratings,
    invalid_documents,
    valid_documents,
)
from reelkin.workspace import (
    checkpoint,
    run_concurrently,
    ensure_parallelism,
    write_table,
)


def load_movies(lines: DataFrame, output_dir: str, strict: bool = False) -> DataFrame:
    """Write the tables ``movies`` and ``quarantine`` from CSV lines, and return the movies."""
    parsed = parse_movie_lines(lines, strict)
    movies, _ = _write_with_quarantine(
        output_dir, "movies", movie_titles(parsed), bad_lines(parsed)
    )
    return movies


def load_ratings(lines: DataFrame, output_dir: str, strict: bool = False) -> DataFrame:
    """Write the tables ``ratings`` and ``quarantine`` from CSV lines.

    Returns one row per line, with ``good`` set to false for quarantined lines.
    """
    parsed = checkpoint(
        parse_rating_lines(ensure_parallelism(lines, "line_no"), strict)
    )
    _write_with_quarantine(
        output_dir,
        "ratings",
        parsed.filter("good").drop("line", "good"),
        bad_lines(parsed),
    )
    return parsed.drop("line")


def load_rating_documents(
    documents: DataFrame, output_dir: str, strict: bool = False
) -> DataFrame:
    """Write the tables ``ratings`` and ``quarantine`` from JSON documents.

    Returns one row per document, with ``problem`` set for quarantined documents.
    """
    extracted = extract_and_checkpoint(documents, strict)
    _write_with_quarantine(
        output_dir, "ratings", valid_documents(extracted), invalid_documents(extracted)
    )
    return extracted


def extract_and_checkpoint(documents: DataFrame, strict: bool = False) -> DataFrame:
    """Parse and checkpoint rating documents, keeping the raw ``body`` only for invalid ones."""
    extracted = extract_ratings(ensure_parallelism(documents, "doc_id"), strict)
    return checkpoint(
        extracted.withColumn("body", F.expr("if(problem IS NULL, NULL, body)"))
    )


def merge_documents(
    documents: DataFrame, rating_store: KeyedStore, quarantine: KeyedStore
) -> DataFrame:
    """Upsert rating documents into the store of current ratings, keyed by user and movie.

    The merge is idempotent. Returns every stored rating with its ``action``: ``'inserted'``,
    ``'updated'`` or ``'kept'``.
    """
    extracted = extract_and_checkpoint(documents)
    existing = rating_store.read() if rating_store.exists() else None
    changes, _ = run_concurrently(
        rating_store.spark,
        lambda: checkpoint(get_rating_upserts(existing, valid_documents(extracted))),
        lambda: quarantine.upsert(invalid_documents(extracted)),
    )
    rating_store.upsert(changes.drop("action"))
    merged = rating_store.read().join(
        changes.select(*RATING_KEY, "action"), RATING_KEY, "left"
    )
    return merged.fillna({"action": "kept"})


def reindex(valid_ratings: DataFrame, output_dir: str) -> DataFrame:
    """Assign dense 32-bit indexes to users and movies, for tools that do not support wider ids.

    Writes the tables ``user_index`` and ``movie_index``. Returns the ratings with both their
    indexes and their ids.
    """

    def write_index(side: str) -> DataFrame:
        ids = valid_ratings.select(F.col(f"{side}_id").alias("id")).distinct()
        index = dense_index(ids, ["id"]).withColumn("idx", as_int32(F.col("idx")))
        return write_table(
            index.toDF(f"{side}_id", f"{side}_idx"), f"{output_dir}/{side}_index"
        )

    sides = ("user", "movie")
    indexes = run_concurrently(
        valid_ratings.sparkSession, *[partial(write_index, side) for side in sides]
    )
    ratings = lookup_join_all(
        valid_ratings.select(*RATING_KEY, "rating"), dict(zip(RATING_KEY, indexes))
    )
    return ratings.select("user_idx", "movie_idx", "rating", *RATING_KEY)


def _write_with_quarantine(
    output_dir: str, name: str, valid_df: DataFrame, invalid_df: DataFrame
) -> list[DataFrame]:
    return run_concurrently(
        valid_df.sparkSession,
        partial(write_table, valid_df, f"{output_dir}/{name}"),
        partial(write_table, invalid_df, f"{output_dir}/quarantine"),
    )
