"""Train a toxicity model: extend its lexicon from labelled texts and fit its feature weights."""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import replace
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.llm.frames import salted_join
from reelkin.llm.lexicon import WILDCARD
from reelkin.llm.tasks import map_texts
from reelkin.llm.toxicity import ToxicityFeatures, TermMatcher, ToxicityModel
from reelkin.operators.arrays import to_matrix
from reelkin.operators.ranking import greatest_per_key, top_per_group
from reelkin.workspace import materialize_scratch_table

STEM_LENGTHS = (4, 5, 6, 7)
MAX_LEARNED_ENTRIES = 5_000
MAX_ORDINARY_WORDS = 100_000
_CANDIDATES_PER_TEXT = 32
# Minimum z-score of toxic versus clean occurrences, under a 50/50 binomial null hypothesis.
_MIN_ASSOCIATION_SCORE = 1.7
_MIN_EXCLUSIVE_SUPPORT = 2
_PRIOR_STRENGTH = 1.0
_NEWTON_STEPS = 100


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    initial_model: ToxicityModel = ToxicityModel(),
    max_labelled: int = 50_000,
) -> ToxicityModel:
    """Fit a model to ``(doc_id, toxic)`` labels, warm-starting from ``initial_model``.

    Samples at most ``max_labelled`` documents by id hash, which bounds both the label broadcast
    and the features collected to the driver. Null labels and ids are ignored. Labels are
    deduplicated by id, and a document is toxic if any of its labels is. Returns ``initial_model``
    if there are no usable labels.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample = materialize_scratch_table(
        greatest_per_key(labelled_docs, ["doc_id"], ["text"])
    )
    if sample.isEmpty():
        return initial_model
    learned_entries = _learn_lexicon_entries(sample)
    severities = {
        **_expand_stems(sample, learned_entries),
        **learned_entries,
        **initial_model.severities,
    }
    model = replace(initial_model, severities=severities)
    ordinary_words = frozenset(
        [*initial_model.ordinary_words, *_find_ordinary_words(sample, model)]
    )
    model = replace(model, ordinary_words=ordinary_words)
    return replace(model, weights=_fit_weights(sample, model))


def _learn_lexicon_entries(sample: DataFrame) -> dict[str, float]:
    """Return the words and stems that predict toxicity, with their smoothed toxic rates.

    Any rare word in a heavily duplicated toxic text looks toxic in isolation. Entries are
    therefore selected greedily by descending association score, and each must still have enough
    support after excluding its largest document overlap with any one previously selected entry.
    """
    severities: dict[str, float] = {}
    entries_by_doc: dict[int, list[str]] = defaultdict(list)
    for entry, toxic_count, clean_count, doc_ids in _select_candidate_entries(
        sample
    ).collect():
        overlap_counts = Counter(
            chain.from_iterable(entries_by_doc[doc_id] for doc_id in doc_ids)
        )
        support = len(doc_ids) - max(overlap_counts.values(), default=0)
        is_supported = (
            support >= _MIN_EXCLUSIVE_SUPPORT
            and toxic_count * support / len(doc_ids) > clean_count
        )
        if is_supported and len(severities) < MAX_LEARNED_ENTRIES:
            severities[entry] = toxic_count / (toxic_count + clean_count + 1)
            for doc_id in doc_ids:
                entries_by_doc[doc_id].append(entry)
    return severities


def _expand_stems(sample: DataFrame, severities: dict[str, float]) -> dict[str, float]:
    """Map each word in the toxic texts that matches a selected stem to that stem's severity.

    Stems only match exact prefixes, so the full words are needed to match misspellings.
    """
    stems = [entry for entry in severities if entry.endswith(WILDCARD)]
    stem_matches = _explode_words_and_stems(sample).filter(
        F.col("toxic") & F.col("entry").isin(stems)
    )
    shortest_stems = stem_matches.groupBy("word").agg(F.min("entry"))
    return {word: severities[stem] for word, stem in shortest_stems.collect()}


def _explode_words_and_stems(sample: DataFrame) -> DataFrame:
    """Return ``(doc_id, toxic, word, entry)`` rows for each text's distinct words and their stems."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0))
    stems = [
        F.when(
            F.length("word") > length,
            F.concat(F.substring("word", 1, length), F.lit(WILDCARD)),
        )
        for length in STEM_LENGTHS
    ]
    return (
        sample.select("doc_id", "toxic", F.explode(words).alias("word"))
        .withColumn("entry", F.explode(F.array("word", *stems)))
        .filter("entry IS NOT NULL")
    )


def _select_candidate_entries(sample: DataFrame) -> DataFrame:
    """Return the top-scoring entries of each toxic text, with their counts and source doc ids."""
    occurrences = _explode_words_and_stems(sample).drop("word")
    significant_entries = materialize_scratch_table(
        occurrences.groupBy("entry")
        .agg(
            F.count_if("toxic").alias("in_toxic"),
            F.count_if(~F.col("toxic")).alias("in_clean"),
        )
        .withColumn(
            "clearness", F.expr("(in_toxic - in_clean) / sqrt(in_toxic + in_clean)")
        )
        .filter(F.col("clearness") >= _MIN_ASSOCIATION_SCORE)
    )
    # Break ties in favour of the most specific entry.
    order = [
        F.desc("clearness"),
        F.col("entry").endswith(WILDCARD),
        -F.length("entry"),
        "entry",
    ]
    toxic_doc_entries = salted_join(
        occurrences.filter("toxic"), significant_entries, "entry"
    ).distinct()
    return (
        top_per_group(toxic_doc_entries, ["doc_id"], order, _CANDIDATES_PER_TEXT)
        .groupBy(*significant_entries.columns)
        .agg(F.collect_list("doc_id"))
        .orderBy(*order)
        .drop("clearness")
    )


def _find_ordinary_words(sample: DataFrame, model: ToxicityModel) -> list[str]:
    """Return the inexact lexicon matches that occur in more than one clean text."""
    near_misses = map_texts(
        lambda texts: map(TermMatcher(model).near_misses, texts), "array<string>"
    )
    occurrences = sample.filter("NOT toxic").select(
        F.explode(near_misses).alias("word")
    )
    repeated_words = occurrences.groupBy("word").count().filter("count > 1")
    top_words = repeated_words.orderBy(F.desc("count"), "word").limit(
        MAX_ORDINARY_WORDS
    )
    return top_words.toArrow()["word"].to_pylist()


def _fit_weights(sample: DataFrame, model: ToxicityModel) -> ToxicityFeatures:
    """Fit logistic regression by damped Newton steps, with a Gaussian prior at ``model.weights``."""
    features_col = map_texts(
        lambda texts: map(TermMatcher(model).evidence, texts), "array<double>"
    )
    table = (
        sample.select("doc_id", "toxic", features_col.alias("evidence"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = to_matrix(table["evidence"])
    labels = table["toxic"].to_numpy()
    weights = prior = np.array(model.weights)
    for _ in range(_NEWTON_STEPS):
        probabilities = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        gradient = features.T @ (probabilities - labels) + _PRIOR_STRENGTH * (
            weights - prior
        )
        hessian = (features.T * probabilities * (1 - probabilities)) @ features
        step = np.linalg.solve(hessian + _PRIOR_STRENGTH * np.eye(len(prior)), gradient)
        weights = weights - step / max(1, np.abs(step).max())
    return ToxicityFeatures(*weights.tolist())
