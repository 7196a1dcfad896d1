"""Corpus operators with production settings, exposed as functions of ``(spark, data_dir)``.

The results are audit tables: one narrow row per input row, with digests instead of the full text.
"""

from __future__ import annotations

import os
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.llm import quality
from reelkin.llm.embedding_dedup import group_near_vectors
from reelkin.llm.mixing import MixPlan, cyclic_weights, plan_mix
from reelkin.llm.packing import pack
from reelkin.llm.pii import PII_DETECTORS, sanitise
from reelkin.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from reelkin.llm.sharding import shuffle_into_shards
from reelkin.llm.simhash import group_near_duplicates
from reelkin.llm.spans import format_spans
from reelkin.llm.tokens import tokenize_and_chunk
from reelkin.llm.toxicity import score_toxicity
from reelkin.llm.toxicity_training import fit_toxicity
from reelkin.llm.warc import Archive
from reelkin.sources.tables import table_path
from reelkin.workspace import resolve_output_folder

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
MIN_COSINE = 0.98
SHARDS = 8
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and chunk documents. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_and_chunk(docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT)


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan the source mix with the production settings."""
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    chunks = tokenize_documents(read_corpus_table(spark, data_dir))
    return pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials detected in each document."""
    scanned = scan_secrets(read_corpus_table(spark, data_dir))
    return scanned.select(
        "doc_id", *_span_report_columns(F.col("secrets"), SECRET_PATTERNS)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with a 20% holdout and score every document."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document and the terms that would disclose it."""
    sanitised = sanitise(read_corpus_table(spark, data_dir).select("doc_id", "text"))
    return sanitised.select(
        "doc_id", *_span_report_columns(F.col("pii"), PII_DETECTORS)
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to a near-duplicate group within its label."""
    return group_near_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), MIN_COSINE
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the quality results and read back whether each document passes the standard policy."""
    path = resolve_output_folder(spark, "quality-ledger", output_dir)
    return quality.write_quality_results(
        read_corpus_table(spark, data_dir), path
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.MINIMAL.keeps()).alias("base_failed"),
        quality.STANDARD.keeps().alias("kept"),
        "failed_rules",
    )


def quality_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the additional documents and words each policy would retain with each rule disabled."""
    return quality.ablate_rules(
        quality.evaluate_quality_rules(read_corpus_table(spark, data_dir))
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position after a uniform shuffle into shards of equal row counts."""
    encoded = F.coalesce("text", F.lit("")).cast("binary")
    digests = {
        "size": F.length(encoded).cast("long") + 1,
        "text_crc32": F.crc32(encoded),
    }
    sharded = shuffle_into_shards(read_corpus_table(spark, data_dir), SHARDS)
    return sharded.withColumns(digests).selectExpr(
        "doc_id", *digests, "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages, in ``output_dir`` if given, and read back the record metadata."""
    archive = Archive(spark, resolve_output_folder(spark, "archive", output_dir))
    archive.write(read_corpus_table(spark, data_dir, "pages"))
    return archive.read().select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the source mix."""
    return plan_standard_mix(read_corpus_table(spark, data_dir)).ledger()


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read_corpus_table(spark, data_dir)
    return group_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def _span_report_columns(spans: Column, pattern_kinds: Collection[str]) -> list[Column]:
    """Return per-kind counts and a digest of the pattern-matched spans, plus a list of all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    return [
        *(
            F.array_size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
