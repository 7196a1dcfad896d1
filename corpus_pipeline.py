"""Pipeline that turns raw documents into packed training sequences.

Each stage is materialized as a table on shared storage before the next one reads it, so losing
an executor requires recomputing at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.llm import queries
from reelkin.llm.packing import pack
from reelkin.llm.pii import sanitise_texts
from reelkin.llm.quality import filter_by_policy
from reelkin.llm.simhash import drop_near_duplicates
from reelkin.workspace import new_scratch_path, write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including null and empty ones."""
    return filter_by_policy(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sanitise texts containing PII and adjust ``n_chars`` to match. No rows are dropped."""
    text_length = F.zeroifnull(F.length("text"))
    sanitised_df = sanitise_texts(
        docs.withColumn("n_chars", F.col("n_chars") - text_length)
    )
    return sanitised_df.withColumn("n_chars", F.col("n_chars") + text_length)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Copies keep their ``doc_id``."""
    return queries.plan_standard_mix(docs).sample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including upsampled copies, and pack token id chunks into sequences."""
    chunks_df = queries.tokenize_documents(docs).withColumn("ids_crc32", F.crc32("ids"))
    return pack(chunks_df, queries.SEQUENCE_TOKENS).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("pii", remove_personal_data),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each under ``output_dir`` or a scratch path."""
    base_path = output_dir or new_scratch_path(spark, "corpus")
    docs = queries.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{base_path}/{name}")
    return docs
