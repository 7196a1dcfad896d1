"""Test water-filling against a reference implementation, and sampling against the mix plan."""

import random
import re
from collections import Counter
from itertools import cycle

from reelkin.llm import queries
from reelkin.llm.mixing import plan_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_physical_plan,
    with_clashing_columns,
)
from tests.tables import frame, to_records, to_sorted_tuples

WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes):
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), cycle([3, 1, 2])))
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_targets_match_reference_and_are_met(spark, run_query):
    rng = random.Random(1)
    counts = {
        "hot": 9000,
        "B": 2500,
        "a": 1500,
        "": 40,
        "￿": 3000,
        "😀": 900,
        None: 4000,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    texts = ["w " * rng.randrange(30) for _ in sources] + [
        *EDGE_CASE_TEXTS,
        None,
        "w " * 40_000,
    ]
    sources += ["odd"] * len(EDGE_CASE_TEXTS) + ["wordless", "hot"]
    docs_df = documents(spark, texts, sources=sources)
    result_df = run_query(queries.source_mix, documents=docs_df)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    rows_by_id = collect_by_id(result_df)

    sizes = dict.fromkeys(sources, 0)
    for doc_id, (text, source) in enumerate(zip(texts, sources)):
        assert rows_by_id[doc_id]["size"] == len((text or "").encode().split())
        sizes[source] += rows_by_id[doc_id]["size"]
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in rows_by_id.values() if row["source"] == source]
        assert all(row["source_size"] == sizes[source] for row in source_rows)
        assert all(abs(row["target"] - target) < 1e-6 for row in source_rows)
        assert all(
            row["taken"] in (0, row["size"], 2 * row["size"]) for row in source_rows
        )
        assert (
            max(row["repeats"] for row in source_rows)
            - min(row["repeats"] for row in source_rows)
            <= 1
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(r["size"] for r in source_rows) / 2
        )
    assert (
        collect_by_id(queries.plan_standard_mix(docs_df.repartition(7)).ledger())
        == rows_by_id
    )


def test_sample_matches_ledger_with_duplicate_ids_and_clashing_columns(
    spark, salted_joins
):
    ids = [*range(56), 7, 7, None, None]
    docs_df = documents(
        spark, ["a b c"] * 60, ids=ids, sources=["x", "y", None, "unweighted"] * 15
    )
    docs_df = with_clashing_columns(docs_df, "origin", "target", "cutoff", "col")
    weights_df = frame(
        spark, WEIGHTS_SCHEMA, [("x", 5.0), ("y", 1.0), (None, 2.0), ("absent", 9.0)]
    )
    mix = plan_mix(docs_df, weights_df, budget=1.0, max_epochs=2.2)
    sample_df = mix.sample(docs_df)
    expected_counts = Counter()
    for row in to_records(mix.ledger()):
        expected_counts[row["doc_id"], row["source"]] += row["repeats"]
    assert sample_df.dtypes == docs_df.dtypes
    assert (
        Counter(to_sorted_tuples(sample_df.select("doc_id", "source")))
        == expected_counts
    )
    assert Counter(source for _, source in expected_counts.elements()) == {
        "x": 33,
        "y": 9,
        None: 18,
    }


def test_heavily_duplicated_rows_are_sampled_exactly_to_target(spark):
    texts = ["a b"] * 600 + ["c d"] * 400
    sources = ["x"] * 600 + [None] * 400
    docs_df = documents(spark, texts, ids=[1] * 600 + [None] * 400, sources=sources)
    docs_df = with_clashing_columns(docs_df, "idx", "ties").selectExpr(
        "*", "map(1, 2) AS m"
    )
    weights_df = frame(spark, WEIGHTS_SCHEMA, [("x", 7.0), (None, 3.0)])
    mix = plan_mix(docs_df, weights_df, budget=1.0, max_epochs=2)
    repeat_counts = Counter(to_sorted_tuples(mix.ledger().select("source", "repeats")))
    assert repeat_counts == {
        ("x", 1): 500,
        ("x", 2): 100,
        (None, 0): 100,
        (None, 1): 300,
    }
    sampled_counts = Counter(
        row["source"] for row in to_records(mix.sample(docs_df.repartition(5)))
    )
    assert sampled_counts == {"x": 700, None: 300}


def test_targets_are_capped_by_max_epochs(spark):
    docs_df = documents(spark, ["a b", "c"], sources=["x", "y"])
    mix = plan_mix(
        docs_df,
        frame(spark, WEIGHTS_SCHEMA, [("x", 1.0), ("y", 9.0)]),
        budget=10,
        max_epochs=3,
    )
    assert to_sorted_tuples(mix.ledger().select("target", "taken")) == [
        (3.0, 3),
        (6.0, 6),
    ]


def test_empty_input(spark):
    assert queries.plan_standard_mix(documents(spark, [])).ledger().count() == 0
