"""Tests comparing SimHash fingerprints and the trie join with brute-force implementations."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from reelkin.llm import queries
from reelkin.llm.simhash import drop_near_duplicates, link_fingerprints
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_prose,
    reference_components,
    with_clashing_columns,
)
from tests.tables import frame, to_sorted_tuples


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_fingerprints_and_components_match_brute_force(spark, run_query):
    texts = [
        f"{make_prose(seed % 10, 500)} {make_prose(seed, seed % 7)}"
        for seed in range(80)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "two  WORDS",
        "a b c d",
        make_prose(1, 20_000),
        *[make_prose(99)] * 40,
    ]
    actual = collect_by_id(
        run_query(queries.simhash_duplicates, documents=documents(spark, texts))
    )
    fingerprints = [reference_fingerprint(text or "") for text in texts]
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    assert [actual[i]["fingerprint"] for i in ids] == [
        f"{value:016x}" for value in fingerprints
    ]
    assert {i: actual[i]["component_id"] for i in ids} == reference_components(
        ids, edges
    )
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)


@pytest.mark.parametrize(
    "budget, task_rows", [(3, 10**6), (3, 400), (0, 10**6), (6, 10**6)]
)
def test_trie_join_components_match_brute_force(spark, budget, task_rows):
    rng = random.Random(budget)
    # Half of the initial values fall under one trie node, which must be split at a low task limit.
    values = [rng.getrandbits(rng.choice([48, 64])) for _ in range(500)]
    for _ in range(900):
        flipped_bits = rng.sample(range(64), rng.randint(1, budget + 2))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    values = sorted({value - 2**63 for value in values})
    fingerprints_df = frame(spark, "id bigint", [(value,) for value in values])
    edges = to_sorted_tuples(link_fingerprints(fingerprints_df, budget, task_rows))
    reference_edges = [
        pair for pair in combinations(values, 2) if hamming_distance(*pair) <= budget
    ]
    assert reference_components(values, edges) == reference_components(
        values, reference_edges
    )


def test_dense_cluster_is_connected_without_emitting_all_pairs(spark):
    edges = to_sorted_tuples(link_fingerprints(spark.range(2**11), 3, 10**6))
    assert len(edges) < 4 * 2**11
    assert set(reference_components(range(2**11), edges).values()) == {0}


def test_deduplication_keeps_one_row_per_component(spark, salted_joins):
    rows = [
        (5, make_prose(1)),
        (2, make_prose(1)),
        (2, make_prose(1)),
        (None, make_prose(1)),
        (2, make_prose(2)),
    ]
    rows += [(None, make_prose(3)), (None, make_prose(3)), (8, None), (9, "")]
    docs = documents(
        spark, [text for _, text in rows], ids=[doc_id for doc_id, _ in rows]
    )
    docs = with_clashing_columns(docs, "fingerprint", "component_id", "identity")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [
        (2, make_prose(1)),
        (2, make_prose(2)),
        (None, make_prose(3)),
        (8, None),
    ]
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text")
    ) == to_sorted_tuples(expected)


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
