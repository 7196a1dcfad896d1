"""Build tag sets, counts and the vocabulary. Tags are always compared by exact match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.operators.indexing import dense_index


def tag_set(tags: Column | str = "tags") -> Column:
    """Return the distinct non-null tags of an array, or an empty array if it is null."""
    return F.array_distinct(F.array_compact(F.coalesce(tags, F.array())))


def tag_counts(catalog: DataFrame) -> DataFrame:
    """Count each tag's ``occurrences``, including duplicates, and its videos (``item_count``)."""
    # Prepend the distinct tags to compute both counts in one pass, without a distinct aggregate.
    exploded = catalog.select("tags", tag_set().alias("distinct_tags")).select(
        F.size("distinct_tags").alias("distinct_count"),
        F.posexplode(F.concat("distinct_tags", "tags")).alias("place", "tag"),
    )
    return (
        exploded.filter("tag IS NOT NULL")
        .groupBy("tag")
        .agg(
            F.count_if(F.expr("place >= distinct_count")).alias("occurrences"),
            F.count_if(F.expr("place < distinct_count")).alias("item_count"),
        )
    )


def vocabulary(catalog: DataFrame, tag_vectors: DataFrame) -> DataFrame:
    """Return tag counts with a dense ``idx`` by descending frequency and an ``in_model`` flag."""
    indexed_tags = dense_index(tag_counts(catalog), [F.desc("occurrences"), "tag"])
    model_tags = tag_vectors.select("tag", F.lit(True).alias("in_model"))
    return indexed_tags.join(model_tags, "tag", "left").fillna({"in_model": False})
