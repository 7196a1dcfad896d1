"""Evaluate document quality rules and record failures in a bitmask.

Scanning the texts is the expensive part of filtering, so it happens once: the results table stores
each document's metrics and one bit per failed rule. A policy is a mask over those bits, so trying
another policy or checking what each rule removes only reads a single integer column.
"""

from __future__ import annotations

import operator
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.llm.frames import pack_row_struct
from reelkin.llm.tasks import map_texts
from reelkin.workspace import write_table

REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"


class QualityMetrics(NamedTuple):
    """Text metrics used by the quality rules. Words are delimited by ASCII whitespace."""

    n_words: int
    word_chars: int  # code points in words
    n_symbols: int
    n_dup_lines: int  # non-blank lines that duplicate an earlier line
    n_repeat_words: int  # words covered by a repeated 5-gram
    n_lines: int  # non-blank lines
    n_upper_words: int  # words with ASCII letters, all of them uppercase
    n_stutter_words: int  # words identical to the previous word
    n_digits: int


# Failure conditions as SQL predicates over the metrics. A rule's position determines its bit in
# stored results, so append new rules at the end and add a new rule to change a threshold.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "symbol_heavy": "100 * n_symbols > 20 * n_words",
    "mostly_repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "shouting": "100 * n_upper_words > 60 * n_words",
    "stuttering": "100 * n_stutter_words > 30 * n_words",
    "mostly_digits": "100 * n_digits > 50 * word_chars",
    "short": "n_words < 50",
    "some_repeated_lines": "100 * n_dup_lines > 30 * n_lines",
}
RULE_BITS = {name: 1 << idx for idx, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass."""

    version: int
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := set(self.rules) - RULES.keys():
            raise ValueError(f"unknown rules: {', '.join(sorted(unknown))}")

    def objections(self) -> Column:
        """Return ``failed_rules`` masked to the rules in this policy."""
        return F.col("failed_rules").bitwiseAND(
            sum({RULE_BITS[name] for name in self.rules})
        )

    def keeps(self) -> Column:
        """Return a predicate that is true for rows that pass this policy."""
        return self.objections() == 0


MINIMAL = Policy(1, ("too_few_words", "repeated_passages"))
STANDARD = Policy(
    2,
    (
        *MINIMAL.rules,
        "symbol_heavy",
        "mostly_repeated_lines",
        "odd_word_length",
        "shouting",
        "stuttering",
        "mostly_digits",
    ),
)
STRICT = Policy(3, (*STANDARD.rules, "short", "some_repeated_lines"))
POLICIES = (MINIMAL, STANDARD, STRICT)


def evaluate_quality_rules(docs: DataFrame) -> DataFrame:
    """Add the :class:`QualityMetrics` columns and the ``failed_rules`` bitmask without a shuffle.

    Each row is evaluated independently on its full text, so duplicates are preserved. A null or
    empty text has no words and fails ``too_few_words``.
    """
    schema = ", ".join(f"{name} bigint" for name in QualityMetrics._fields)
    metrics = docs.select(
        pack_row_struct(docs, without=[*QualityMetrics._fields, "failed_rules"]),
        map_texts(partial(map, measure), schema).alias("measured"),
    ).select("row", "measured.*")
    bits = [
        F.expr(f"if({condition}, {RULE_BITS[name]}L, 0L)")
        for name, condition in RULES.items()
    ]
    failure_mask = reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
    return metrics.select(
        "row.*", *QualityMetrics._fields, failure_mask.alias("failed_rules")
    )


def write_quality_results(docs: DataFrame, path: str) -> DataFrame:
    """Write quality results per ``doc_id``, excluding ``text``, to a new table and read it back."""
    return write_table(
        evaluate_quality_rules(docs.select("doc_id", "text")).drop("text"), path
    )


def filter_by_policy(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return the rows that pass ``policy``, with their columns unchanged."""
    return (
        evaluate_quality_rules(docs.select(pack_row_struct(docs), "text"))
        .filter(policy.keeps())
        .select("row.*")
    )


def ablate_rules(
    quality_results: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Report the impact of each rule in each policy, in one pass over the quality results.

    Per ``policy_version`` and ``rule``: ``n_failed`` documents fail the rule, and ``n_regained``
    of them, containing ``words_regained`` words, fail no other rule in the policy. ``n_kept``
    documents pass the full policy. An empty input returns no rows.
    """
    counts_by_mask = quality_results.groupBy("failed_rules").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    policy_rules = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(name).alias("rule"),
            F.lit(RULE_BITS[name]).cast("long").alias("bit"),
            policy.objections().alias("objections"),
        )
        for policy in policies
        for name in policy.rules
    ]
    return (
        counts_by_mask.select("docs", "words", F.inline(F.array(*policy_rules)))
        .groupBy("policy_version", "rule")
        .agg(
            F.expr("sum(if((objections & bit) <> 0, docs, 0)) AS n_failed"),
            F.expr("sum(if(objections = bit, docs, 0)) AS n_regained"),
            F.expr("sum(if(objections = bit, words, 0)) AS words_regained"),
            F.expr("sum(if(objections = 0, docs, 0)) AS n_kept"),
        )
    )


def measure(text: bytes) -> QualityMetrics:
    """Compute the quality metrics for one UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return QualityMetrics(
        n_words=len(words),
        word_chars=len(
            text.translate(None, string.whitespace.encode()).decode(errors="replace")
        ),
        n_symbols=len(text) - len(text.translate(None, SYMBOLS)),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_words_in_repeated_windows(words),
        n_lines=len(lines),
        n_upper_words=sum(map(bytes.isupper, words)),
        n_stutter_words=sum(map(operator.eq, words, words[1:])),
        n_digits=len(text) - len(text.translate(None, string.digits.encode())),
    )


def _count_words_in_repeated_windows(words: list[bytes]) -> int:
    windows = list(zip(*(words[shift:] for shift in range(REPEAT_WINDOW))))
    counts = Counter(windows)
    covered = covered_until = 0
    if len(counts) < len(windows):
        for start, window in enumerate(windows):
            if counts[window] > 1:
                covered += start + REPEAT_WINDOW - max(start, covered_until)
                covered_until = start + REPEAT_WINDOW
    return covered
