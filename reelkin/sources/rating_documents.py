"""Ratings held as JSON documents, such as ``{"userId": 7, "movieId": 9, "rating": 3.5}``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.json_members import float_member, integer_member, parse_object

# Required JSON fields in validation order, mapped to their output columns and type parsers.
_JSON_FIELDS = {
    "userId": ("user_id", integer_member),
    "movieId": ("movie_id", integer_member),
    "rating": ("rating", float_member),
}


def extract_ratings(documents: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``user_id``, ``movie_id``, ``rating`` and ``problem`` to rows with a JSON ``body``.

    ``problem`` is null for a valid document. Otherwise it is ``'body'`` or the name of the first
    field that is missing or has the wrong type, and the three parsed columns are null. In
    ``strict`` mode, an invalid document fails the job instead.
    """
    # The generator blocks predicate pushdown, which would duplicate the parsing expressions.
    parsed_body = F.explode(F.array(parse_object("body", list(_JSON_FIELDS))))
    fields = F.col("_members")
    value_cols = {
        column: parser(fields[name]) for name, (column, parser) in _JSON_FIELDS.items()
    }
    error_field = F.when(fields.isNull(), "body")
    for name, (column, _) in _JSON_FIELDS.items():
        error_field = error_field.when(F.col(column).isNull(), name)
    if strict:
        message = F.format_string(
            "document %s has an invalid %s", "doc_id", error_field
        )
        error_field = F.when(error_field.isNotNull(), F.raise_error(message)).otherwise(
            error_field
        )

    parsed_df = documents.withColumn("_members", parsed_body).withColumns(value_cols)
    checked_df = parsed_df.withColumn("problem", error_field).drop("_members")
    is_valid = F.col("problem").isNull()
    return checked_df.withColumns(
        {name: F.when(is_valid, F.col(name)) for name in value_cols}
    )


def valid_documents(parsed_df: DataFrame) -> DataFrame:
    """Return the typed ratings from documents that passed validation."""
    return parsed_df.filter("problem IS NULL").drop("body", "problem")


def invalid_documents(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid ``(doc_id, body, problem)`` rows to quarantine."""
    return parsed_df.filter("problem IS NOT NULL").select("doc_id", "body", "problem")
