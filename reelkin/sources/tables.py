"""Schemas and readers for the Parquet input tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

_VIDEO_FIELDS = (
    "title string, tags array<string>, watch bigint, movie_id bigint, duration_s int, "
    "description string"
)
_LINES_SCHEMA = "line_no bigint, line string"

SCHEMAS = {
    "video_crawls": (
        f"crawl_id bigint, item_id string, {_VIDEO_FIELDS}, "
        "spider_name string, created_time timestamp, save_date date"
    ),
    "index_docs": f"id string, crawl_id bigint, {_VIDEO_FIELDS}, sim array<string>",
    "tag_vectors": "tag string, features array<float>",
    "item_vectors": "id string, features array<float>",
    "publish_runs": (
        "run_id bigint, started_at timestamp, ended_at timestamp, "
        "count_before bigint, count_after bigint"
    ),
    "ratings": (
        "user_id bigint, movie_id bigint, rating double, rated_at timestamp, received_at timestamp"
    ),
    "rating_docs": "doc_id string, body string, indexed_at timestamp",
    "rating_lines": _LINES_SCHEMA,
    "movie_lines": _LINES_SCHEMA,
    "user_factors": "user_id bigint, features array<float>",
    "movie_factors": "movie_id bigint, features array<float>",
    "rec_requests": "request_id bigint, user_id bigint, wanted int, requested_at timestamp",
}

# Columns required for cleaning and the digest. All others pass through unchanged.
REQUIRED_CATALOG_COLUMNS = {
    "crawl_id": "bigint",
    "item_id": "string",
    "title": "string",
    "tags": "array<string>",
    "watch": "bigint",
    "created_time": "timestamp",
    "save_date": "date",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path under ``data_dir``. It may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def require_columns(
    df: DataFrame, required_types: Mapping[str, str], label: str
) -> DataFrame:
    """Validate and return ``df``. Raise ``ValueError`` listing any missing or mistyped columns."""
    # Treat timestamp_ntz as timestamp, since both sort the same way.
    actual_types = {name: dtype.removesuffix("_ntz") for name, dtype in df.dtypes}
    errors = [
        f"column {name} is {actual_types.get(name, 'missing')}, expected {dtype}"
        for name, dtype in required_types.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise ValueError(f"{label}: {'; '.join(errors)}")
    return df


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read raw crawls with an inferred schema and validate the required columns."""
    return require_columns(
        spark.read.parquet(path), REQUIRED_CATALOG_COLUMNS, f"catalog {path}"
    )
