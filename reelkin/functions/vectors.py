"""Vector arithmetic on array columns, computed in double precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_DIGITS = 4
SCORE_SCALE = 10**SCORE_DIGITS


def is_finite(value: Column) -> Column:
    """Return true if the value is not null, NaN or infinite."""
    # Avoid a comparison: Spark would treat it as selective and inject Bloom filter scans.
    return value.isNotNull() & ~F.isnan(value * 0)


def all_finite(vector: Column | str) -> Column:
    """Return true if the vector is non-empty and has no null, NaN or infinite elements."""
    has_no_missing = ~F.array_contains(vector, F.lit(float("nan")).cast("float"))
    has_finite_bounds = is_finite(F.array_min(vector)) & is_finite(F.array_max(vector))
    return F.coalesce(has_no_missing & has_finite_bounds, F.lit(False))


def is_nonzero(vector: Column | str) -> Column:
    """Return true if the vector has at least one nonzero element."""
    return (F.array_max(vector) != 0) | (F.array_min(vector) != 0)


def fingerprint(vector: Column | str) -> list[Column]:
    """Return two 64-bit hashes to use as a grouping key for identical vectors."""
    return [F.xxhash64(vector), F.xxhash64(F.lit(1), vector)]


def dot(x: Column | str, y: Column | str) -> Column:
    """Compute the dot product, raising an error if the vector lengths differ."""
    products = F.zip_with(x, y, lambda a, b: a.cast("double") * b)
    total = F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)
    error_msg = F.format_string(
        "vector lengths differ: %d and %d", F.size(x), F.size(y)
    )
    return F.when(
        F.array_size(x) != F.array_size(y), F.raise_error(error_msg)
    ).otherwise(total)


def unrolled_dot(x: str, y: str, dim: int) -> Column:
    """Compute the dot product for a small, known dimension, unrolled for code generation."""
    return F.expr(" + ".join(f"double(`{x}`[{i}]) * `{y}`[{i}]" for i in range(dim)))


def round_to_float32(value: Column) -> Column:
    """Round a double to float32 precision, which all norms in score calculations use."""
    return value.cast("float").cast("double")


def l2_norm(x: Column | str) -> Column:
    """Compute the Euclidean norm, rounded to float32 precision."""
    return round_to_float32(F.sqrt(dot(x, x)))


def cosine(x: Column | str, y: Column | str) -> Column:
    """Return the cosine similarity, or null if either vector is zero or null."""
    return F.try_divide(dot(x, y), l2_norm(x) * l2_norm(y))


def round_score(score: Column | str, digits: int = SCORE_DIGITS) -> Column:
    """Round halves away from zero. The result is never negative zero."""
    return F.round(score, digits) + 0.0


def to_scaled_score(score: Column) -> Column:
    """Convert a rounded score to a fixed-point integer for exact sums and tie comparisons."""
    return F.rint(score * SCORE_SCALE).cast("bigint")
