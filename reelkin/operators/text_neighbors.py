"""Nearest neighbors by TF-IDF over titles and descriptions, for untagged videos."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.joins import lookup_join
from reelkin.operators.sparse_cosine import sparse_neighbors
from reelkin.workspace import (
    checkpoint,
    run_concurrently,
    ensure_parallelism,
    materialize_scratch_table,
)

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def tfidf_neighbors(videos: DataFrame, documents: DataFrame, k: int) -> DataFrame:
    """Return ``(id, rank, neighbor_id, score)`` for each video's top ``k`` documents by TF-IDF.

    A term that appears in ``d`` of ``n`` documents has an IDF of ``ln((n + 1) / (d + 1))``.
    Only positive scores are returned.
    """
    query_counts, candidate_counts, document_count = run_concurrently(
        videos.sparkSession,
        lambda: _word_counts(videos),
        lambda: _word_counts(documents),
        documents.count,
    )
    doc_freqs = materialize_scratch_table(
        candidate_counts.groupBy("feature").agg(F.count("*").alias("holders"))
    )
    weight = F.col("count") * F.ln((document_count + 1) / (F.zeroifnull("holders") + 1))
    queries, candidates = (
        lookup_join(counts, doc_freqs, "feature", "left")
        .withColumn("weight", weight)
        .filter("weight > 0")
        for counts in (query_counts, candidate_counts)
    )
    return sparse_neighbors(queries, candidates, k).filter("score > 0").drop("shared")


def _word_counts(videos: DataFrame) -> DataFrame:
    texts = ensure_parallelism(videos.select("id", "title", "description"), "id")
    words = F.regexp_extract_all(
        F.concat_ws(" ", "title", "description"), F.lit(_WORD_PATTERN), 0
    )
    tokens = texts.select("id", F.explode(words).alias("word"))
    return checkpoint(tokens.groupBy("id", F.lower("word").alias("feature")).count())
