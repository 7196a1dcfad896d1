"""Read headerless movie and rating CSV files and parse their fields by position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkin.functions.csv_fields import (
    decimal_field,
    integer_field,
    has_valid_quoting,
    text_field,
)
from reelkin.operators.joins import broadcast_if_small
from reelkin.operators.ranking import greatest_per_key
from reelkin.workspace import estimated_bytes

_MIN_SPLIT_BYTES = 4 * 2**20
_SPLIT_ROW_BYTES = 256


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a directory in filename order, as ``(line_no, line)`` rows.

    Line numbers start at 1. Splits are read in parallel and offset by the cumulative line count
    of the preceding splits, so only the counts (one row per split) need a global sort.
    """
    split = F.struct("_metadata.file_path", "_metadata.file_block_start").alias("split")
    text_df = spark.read.text(path)
    max_splits = (
        len(text_df.inputFiles()) + estimated_bytes(text_df) // _MIN_SPLIT_BYTES
    )
    lines = text_df.select(
        F.col("value").alias("line"),
        split,
        F.monotonically_increasing_id().alias("row"),
    )
    splits = lines.groupBy("split").agg(
        F.max("row").alias("last"), F.count("*").alias("size")
    )
    last_line_no = F.sum("size").over(Window.orderBy("split"))
    offsets = splits.select("split", (last_line_no - F.col("last")).alias("shift"))
    numbered_df = lines.join(
        broadcast_if_small(offsets, max_splits * _SPLIT_ROW_BYTES), "split"
    )
    return numbered_df.select((F.col("row") + F.col("shift")).alias("line_no"), "line")


def parse_movie_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``movie_id``, ``title`` and ``good`` to numbered lines. Extra fields are ignored.

    Malformed lines get null fields, or fail the job in ``strict`` mode.
    """
    title = F.nullif(text_field("line", 1), F.lit(""))
    return _parse_lines(lines, strict, movie_id=integer_field("line", 0), title=title)


def parse_rating_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``user_id``, ``movie_id``, ``rating`` and ``good`` to numbered lines.

    Malformed lines get null fields, or fail the job in ``strict`` mode.
    """
    return _parse_lines(
        lines,
        strict,
        user_id=integer_field("line", 0),
        movie_id=integer_field("line", 1),
        rating=decimal_field("line", 2),
    )


def movie_titles(parsed_df: DataFrame) -> DataFrame:
    """Return ``(movie_id, title, line_no)`` from the last valid line for each movie."""
    valid_df = parsed_df.filter("good").select("movie_id", "title", "line_no")
    return greatest_per_key(valid_df, ["movie_id"], ["line_no"])


def bad_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed ``(line_no, line)`` rows to quarantine."""
    return parsed_df.filter("NOT good").select("line_no", "line")


def _parse_lines(lines: DataFrame, strict: bool, **fields: Column) -> DataFrame:
    quoting_valid = F.coalesce(has_valid_quoting("line"), F.lit(False)).alias("good")
    record = F.struct(
        *[value.alias(name) for name, value in fields.items()], quoting_valid
    )
    is_valid = F.col("good")
    for name in fields:
        is_valid &= F.col(name).isNotNull()
    if strict:
        error_message = F.format_string("line %d cannot be read: %s", "line_no", "line")
        is_valid = F.assert_true(is_valid, error_message).isNull()
    # The generator blocks predicate pushdown, which would duplicate the parsing expressions.
    parsed_df = lines.select("*", F.inline(F.array(record))).withColumn(
        "good", is_valid
    )
    return parsed_df.withColumns(
        {name: F.when(F.col("good"), F.col(name)) for name in fields}
    )
