"""Tests for secret scanning. All credentials are synthetic."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelkin.llm import queries
from reelkin.llm.secret_scan import looks_random, scan_secrets, window_entropies
from reelkin.llm.spans import redact
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_prose,
    with_clashing_columns,
)
from tests.tables import to_records

RANDOM_KEY = "q7Zp2LmX9vRt4KcW8bNy3HdF"
FRAGMENTS = [
    *(
        "password",
        "PASSWD",
        "Secret",
        "token",
        "toKen",
        "api_key",
        "ApiKey",
        "AKIA",
        "😀",
    ),
    *(
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "abc",
        "0123456789ab",
        "ZZ99ZZ99",
        "token=",
        "x.y-z",
    ),
]


def find_known_patterns(text):
    keywords = "password|passwd|secret|token|api_?key"
    assignment_pattern = (
        rf"""({keywords})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    findings = [
        ("assign", m)
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    findings += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    findings += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    findings.sort(key=lambda finding: finding[1].start())
    return [f"{kind}:{match.start()}:{match.end()}" for kind, match in findings]


def test_known_patterns_match_regex_reference(spark, run_query):
    texts = [
        "".join(random.Random(seed).choices(FRAGMENTS, k=300)) for seed in range(100)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        make_prose(1, 50_000) + " AKIA" + "Q7" * 8,
        "f" * 100_000,
    ]
    rows_by_id = collect_by_id(
        run_query(queries.secret_findings, documents=documents(spark, texts))
    )
    for doc_id, text in enumerate(texts):
        expected, row = find_known_patterns(text or ""), rows_by_id[doc_id]
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row["spans"]) == expected
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)


@given(st.text("abcdef01", max_size=60), st.integers(1, 20))
def test_sliding_window_entropy_matches_brute_force(text, window_size):
    window_counts = [
        Counter(text[i : i + window_size]) for i in range(len(text) - window_size + 1)
    ]
    expected = [
        -sum(n / window_size * math.log2(n / window_size) for n in w.values())
        for w in window_counts
    ]
    assert list(window_entropies(text, window_size)) == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.printable[:62] + "+/",
    ],
)
def test_detects_random_keys_for_each_alphabet(alphabet):
    keys = ["".join(random.Random(seed).choices(alphabet, k=32)) for seed in range(500)]
    assert sum(map(looks_random, keys)) >= 0.95 * len(keys)


def test_detects_single_case_keys_after_prefix_and_inside_path(spark):
    # The keys are synthetic.
    keys = [RANDOM_KEY.lower(), "3f9a3c7e1f9b2a7c1e0d3b"]
    keys += [key.upper() for key in keys]
    texts = [
        template.format(key)
        for key in keys
        for template in ("key-{}", "/hooks/{}/run", "Live_{}")
    ]
    benign_texts = [
        "/builds/2024-01-30/x86_64/quick-brown-fox",
        "order-3141592653589793238462",
    ]
    rows_by_id = collect_by_id(scan_secrets(documents(spark, [*texts, *benign_texts])))
    expected = [[{"start": 0, "end": len(text), "kind": "entropy"}] for text in texts]
    assert [rows_by_id[i]["secrets"] for i in sorted(rows_by_id)] == [*expected, [], []]


def test_allowlist_suppresses_false_positives_but_not_known_patterns(spark):
    benign_texts = [
        "123e4567-E89b-12d3-A456-42661417f0c9",
        f"sha384-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
        "QuickBrownFoxJumpsOver2LazyDogs",
        "unconstitutionalityandmore 3141592653589793238462",
    ]
    secret_texts = [
        f"key {RANDOM_KEY}==",
        "z" * 99 + RANDOM_KEY + "z" * 99,
        f"token={RANDOM_KEY}EXAMPLE",
    ]
    secret_texts.append(f"token={RANDOM_KEY}")
    rows_by_id = collect_by_id(
        scan_secrets(documents(spark, [*secret_texts, *benign_texts]))
    )
    kinds = [
        [span["kind"] for span in rows_by_id[i]["secrets"]] for i in sorted(rows_by_id)
    ]
    assert kinds[:4] == [["entropy"], ["entropy"], ["assign"], ["assign", "entropy"]]
    assert kinds[4:] == [[]] * len(benign_texts)
    assert (
        scan_secrets(documents(spark, secret_texts[:1]), ["^q7Z"]).first().secrets == []
    )


def test_redacts_overlapping_secrets_as_one_span(spark):
    texts = [f"😀 token={'a1' * 15}x{'b2' * 15} and﻿ {RANDOM_KEY}﻿!", None, "plain"]
    scanned_df = scan_secrets(documents(spark, texts))
    redacted_by_id = collect_by_id(
        scanned_df.withColumn("text", redact(F.col("text"), F.col("secrets")))
    )
    expected = ["😀 [ASSIGN] and﻿ [ENTROPY]﻿!", None, "plain"]
    assert [redacted_by_id[i]["text"] for i in range(3)] == expected


def test_handles_duplicate_rows_clashing_columns_and_empty_input(spark):
    docs_df = documents(spark, [RANDOM_KEY] * 2, ids=[None, None])
    first, second = to_records(scan_secrets(with_clashing_columns(docs_df, "secrets")))
    assert first == second and first["key"] == "mine" and len(first["secrets"]) == 1
    assert scan_secrets(documents(spark, [])).count() == 0
