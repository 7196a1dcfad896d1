"""Test quality rule evaluation against pure-Python reference counts."""

import re

import pytest

from reelkin.llm import quality, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_physical_plan,
    make_prose,
    with_clashing_columns,
)
from tests.tables import to_records

# Synthetic texts, each deliberately corrupted to fail the named rule.
LOW_QUALITY_TEXTS = {
    "too_few_words": make_prose(1, 9),
    "repeated_passages": f"{make_prose(2)} {make_prose(2)}",
    "symbol_heavy": make_prose(3).replace(" ", "## "),
    "mostly_repeated_lines": make_prose(4) + "\nmenu" * 4,
    "odd_word_length": " ".join(word * 3 for word in make_prose(5).split()),
    "shouting": make_prose(6).upper(),
    "stuttering": " ".join(f"{word} {word}" for word in make_prose(7).split()),
    "mostly_digits": " ".join(map(str, range(1000, 1080))),
}
TEXTS = [
    *EDGE_CASE_TEXTS,
    *LOW_QUALITY_TEXTS.values(),
    make_prose(8),
    make_prose(9, 10),
    "a " * 6,
    make_prose(10, 60_000),
]


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngram_starts = {}
    for start in range(len(words) - 4):
        ngram_starts.setdefault(tuple(words[start : start + 5]), []).append(start)
    repeated_positions = {
        s + i
        for starts in ngram_starts.values()
        if len(starts) > 1
        for s in starts
        for i in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_metrics_match_reference_counts(spark, run_query):
    rows_by_id = collect_by_id(
        run_query(queries.quality_verdicts, documents=documents(spark, TEXTS))
    )
    for doc_id, text in enumerate(TEXTS):
        assert reference_counts(text or "").items() <= rows_by_id[doc_id].items()
        assert not (rows_by_id[doc_id]["base_failed"] and rows_by_id[doc_id]["kept"])


def test_each_low_quality_text_sets_only_its_rule_bit(spark):
    evaluated_df = quality.evaluate_quality_rules(
        documents(spark, [*LOW_QUALITY_TEXTS.values(), make_prose(8)])
    )
    rows_by_id = collect_by_id(
        evaluated_df.select("doc_id", quality.STANDARD.objections().alias("bits"))
    )
    assert [rows_by_id[i]["bits"] for i in sorted(rows_by_id)] == [
        *map(quality.RULE_BITS.get, LOW_QUALITY_TEXTS),
        0,
    ]


def test_ablation_matches_policy_with_rule_removed(spark):
    evaluated_df = quality.evaluate_quality_rules(documents(spark, TEXTS))
    failures = [
        (
            {
                name
                for name, bit in quality.RULE_BITS.items()
                if row["failed_rules"] & bit
            },
            row,
        )
        for row in to_records(evaluated_df)
    ]
    report = {
        (row["policy_version"], row["rule"]): row
        for row in to_records(quality.ablate_rules(evaluated_df))
    }
    for policy in quality.POLICIES:
        for rule in policy.rules:
            regained = [
                row for failed, row in failures if failed & set(policy.rules) == {rule}
            ]
            rule_stats = report[policy.version, rule]
            assert rule_stats["n_failed"] == sum(
                rule in failed for failed, _ in failures
            )
            assert rule_stats["n_kept"] == sum(
                failed.isdisjoint(policy.rules) for failed, _ in failures
            )
            assert rule_stats["n_regained"] == len(regained)
            assert rule_stats["words_regained"] == sum(
                row["n_words"] for row in regained
            )


def test_filter_preserves_columns_and_duplicates_and_evaluates_udf_once(spark):
    docs_df = documents(
        spark, [make_prose(1), make_prose(1), make_prose(2), None], ids=[1, 1, None, 3]
    )
    docs_df = with_clashing_columns(docs_df, "n_words", "failed_rules", "measured")
    filtered_df = quality.filter_by_policy(docs_df)
    assert get_physical_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)
    assert to_records(filtered_df) == to_records(docs_df)[:3]


def test_handles_empty_input_and_rejects_unknown_rule(spark):
    assert (
        quality.ablate_rules(
            quality.evaluate_quality_rules(documents(spark, []))
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="unknown rules: nope"):
        quality.Policy(9, ("nope",))


def test_additional_rules_agree_with_labels(spark, medium_dir):
    verdicts_df = queries.quality_verdicts(spark, medium_dir).filter("NOT base_failed")
    labels_df = queries.read_corpus_table(spark, medium_dir, "labels")
    labelled_rows = to_records(verdicts_df.join(labels_df, "doc_id"))
    assert (
        sum(row["kept"] == row["quality"] for row in labelled_rows)
        >= 0.99 * len(labelled_rows)
        > 0
    )
