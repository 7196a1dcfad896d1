"""Canonicalize tags that differ only in case, whitespace or Unicode normalization form."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.operators.joins import lookup_join
from reelkin.operators.tags import tag_counts
from reelkin.workspace import checkpoint


def normalize_tag(tag: Column | str) -> Column:
    """Normalize a tag to lowercase NFKC, trimming and collapsing whitespace. Accents are kept."""

    # Spark has no built-in function for Unicode normalization.
    @F.arrow_udf("string")
    def to_nfkc_lower(tags: pa.Array) -> pa.Array:
        normalized = [
            tag and unicodedata.normalize("NFKC", tag).lower()
            for tag in tags.to_pylist()
        ]
        return pa.array(normalized, pa.string())

    return F.trim(F.regexp_replace(to_nfkc_lower(tag), r"\p{IsWhite_Space}+", " "))


def build_canonical_tag_map(items: DataFrame) -> DataFrame:
    """Map each ``tag`` to its canonical ``name``: the spelling variant used by the most videos.

    Ties are broken lexicographically. Whitespace-only tags are excluded.
    """
    variants = checkpoint(
        tag_counts(items).withColumn("form", normalize_tag("tag"))
    ).filter("form <> ''")
    canonical = F.min(F.struct(-F.col("item_count"), "tag"))["tag"].alias("name")
    return lookup_join(
        variants, variants.groupBy("form").agg(canonical), "form"
    ).select("tag", "name")


def canonicalize_tags(items: DataFrame, tag_map: DataFrame) -> DataFrame:
    """Replace each item's ``tags`` with their canonical names, preserving order and duplicates.

    Adds two counts: ``respelled`` for tags whose text changed, and ``dropped`` for unmapped tags.
    """
    exploded = items.select("item_id", F.posexplode("tags").alias("place", "tag"))
    ordered_names = F.sort_array(F.collect_list(F.struct("place", "name")))["name"]
    tags_by_item = (
        lookup_join(exploded, tag_map, "tag", "left")
        .groupBy("item_id")
        .agg(
            F.array_compact(ordered_names).alias("_names"),
            F.expr("int(count_if(name <> tag)) AS respelled"),
            F.expr("int(count_if(name IS NULL)) AS dropped"),
        )
    )
    canonicalized = items.join(tags_by_item, "item_id").withColumn(
        "tags", F.col("_names")
    )
    return canonicalized.select(*items.columns, "respelled", "dropped")
