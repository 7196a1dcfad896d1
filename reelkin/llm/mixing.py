"""Mix sources to target weights by capped water-filling. Only SQL functions are used.

A word budget is allocated across sources by weight. To avoid oversampling small sources, each
source is capped at a maximum number of epochs. The excess is redistributed to the other sources
by weight until none exceeds its cap.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkin.llm.frames import WORD, salted_join, with_row_index, pack_row_struct
from reelkin.operators.indexing import dense_index
from reelkin.workspace import materialize_scratch_table

# Refine each source's cutoff using the top 12 bits of the sampling hash, then 24, then all 64.
# Per source, a task sees at most 4,096 bucket sums or a 16-millionth of the documents.
_IGNORED_BITS = (52, 40, 0)


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan that sets each document's repeat count. Created by :func:`plan_mix`.

    Attributes:
        sizes: ``doc_id``, ``origin``, ``size`` and the sampling hash ``draw`` per document.
            ``origin`` wraps the source in a struct to make it a null-safe join key.
        sources: ``source_size``, ``target``, ``whole_epochs`` and ``cutoff`` per ``origin``.
            Documents whose hash is below the cutoff get one extra repeat, as do ``ties_taken``
            of the ``ties`` documents whose hash equals it.
        seed: The seed for the sampling hash.
    """

    sizes: DataFrame
    sources: DataFrame
    seed: int

    def ledger(self) -> DataFrame:
        """Return one row per document with its ``repeats`` and sampled word count (``taken``)."""
        return self._with_repeats(self.sizes).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.expr("size * repeats AS taken"),
            "repeats",
            "origin.source",
        )

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return each row of the planned ``docs``, unchanged, as many times as its repeat count."""
        hashed_docs = docs.select(
            pack_row_struct(docs), _source_key(), _sampling_hash(self.seed)
        )
        copies = F.explode(F.array_repeat(F.lit(0), F.col("repeats")))
        return self._with_repeats(hashed_docs).select("row", copies).select("row.*")

    def _with_repeats(self, hashed_docs: DataFrame) -> DataFrame:
        """Add ``repeats``. Duplicates share a hash, so a row index breaks ties at the cutoff."""
        rows = salted_join(hashed_docs, self.sources, "origin").withColumn(
            "idx", F.lit(0)
        )
        if not self.sources.filter("ties > 1").isEmpty():
            is_tied = F.expr("draw <=> cutoff AND ties > 1")
            content_hash = F.xxhash64(F.struct(*hashed_docs.columns).cast("string"))
            tied_rows = with_row_index(rows.filter(is_tied), ["origin", content_hash])
            rows = rows.filter(~is_tied).unionByName(tied_rows)
        has_extra_repeat = "draw < cutoff OR draw = cutoff AND idx % ties < ties_taken"
        return rows.withColumn(
            "repeats", F.expr(f"int(whole_epochs + if({has_extra_repeat}, 1, 0))")
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: float,
    seed: int = 42,
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus word count, capping each source at ``max_epochs``.

    ``weights`` has one ``(source, weight)`` row per source. Null is treated as a regular source.
    Sources with no positive weight or no words contribute nothing. If the budget cannot be met
    within the caps, every source is sampled up to its cap.

    Each document appears once per whole epoch of its source. For the fractional epoch, documents
    are sampled in seeded order until the target is met, to within half a document. Duplicate rows
    count as separate documents. A null text has size 0. The plan does not depend on partitioning
    or row order.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError("budget must not be negative and max_epochs must be positive")
    size = F.zeroifnull(F.regexp_count("text", F.lit(WORD))).cast("long").alias("size")
    sizes = materialize_scratch_table(
        docs.select("doc_id", _source_key(), size, _sampling_hash(seed))
    )
    source_stats = materialize_scratch_table(
        sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(weights.select(_source_key(), "weight"), "origin", "left")
        .withColumn("weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0)))
        .withColumn("cap", F.col("source_size") * float(max_epochs))
    )
    target = F.least(
        "cap", F.col("weight") * _solve_words_per_weight(source_stats, budget)
    )
    targets = source_stats.select(
        "origin", "source_size", target.alias("target")
    ).withColumn(
        "whole_epochs", F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    )
    return MixPlan(
        sizes,
        materialize_scratch_table(
            targets.join(_compute_sampling_cutoffs(sizes, targets), "origin", "left")
        ),
        seed,
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""
    ranked = dense_index(docs.select("source").distinct(), [F.asc_nulls_last("source")])
    weight = F.get(
        F.lit([float(w) for w in cycle]), (F.col("idx") % len(cycle)).cast("int")
    )
    return ranked.select("source", weight.alias("weight"))


def _source_key() -> Column:
    return F.struct("source").alias("origin")


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")


def _solve_words_per_weight(source_stats: DataFrame, budget: float) -> float:
    """Solve for the words per unit of weight at which the capped targets exhaust the budget.

    Each iteration caps the sources that exceed their limit and redistributes the remaining budget.
    The water level never decreases, so the loop ends once an iteration caps no new source.
    """
    level, prev_num_uncapped = 0.0, None
    while True:
        is_uncapped = (F.col("weight") > 0) & (F.col("weight") * level < F.col("cap"))
        total_words, capped_words, uncapped_weight, num_uncapped = source_stats.agg(
            F.sum("source_size"),
            F.sum(
                F.when(~is_uncapped & (F.col("weight") > 0), F.col("cap")).otherwise(0)
            ),
            F.sum(F.when(is_uncapped, F.col("weight"))),
            F.count_if(is_uncapped),
        ).first()
        if num_uncapped in (0, prev_num_uncapped):
            return level
        level = max(level, (budget * total_words - capped_words) / uncapped_weight)
        prev_num_uncapped = num_uncapped


def _compute_sampling_cutoffs(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the sampling hash cutoff that fills each source's fractional epoch.

    The cutoff is a weighted quantile. Sorting by source would put a skewed source in one task,
    so each step sums sizes per hash bucket and refines only the bucket containing the cutoff.
    """
    remaining_words = F.col("target") - F.col("whole_epochs") * F.col("source_size")
    cutoffs = targets.select("origin", remaining_words.alias("missing")).filter(
        "missing > 0"
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("origin").orderBy("range")
    ) - F.col("words")
    candidates = sizes
    for ignored_bits in _IGNORED_BITS:
        bucket = F.shiftright("draw", ignored_bits).alias("range")
        cutoffs = materialize_scratch_table(
            candidates.groupBy("origin", bucket)
            .agg(F.sum("size").alias("words"), F.count("*").alias("ties"))
            .join(cutoffs.select("origin", "missing"), "origin")
            .withColumn("missing", F.col("missing") - preceding_words)
            .filter("missing > 0 AND missing <= words")
        )
        if ignored_bits:
            cutoff_buckets = cutoffs.select(F.struct("origin", "range").alias("at"))
            bucketed_sizes = sizes.withColumn("at", F.struct("origin", bucket))
            candidates = salted_join(bucketed_sizes, cutoff_buckets, "at")
    ties_taken = "bigint(round(missing * ties / words)) AS ties_taken"
    return cutoffs.selectExpr("origin", "range AS cutoff", "ties", ties_taken)
