"""Test token pieces against direct tokenization, and local search against exhaustive swaps."""

import os
import random
import struct
import zlib
from itertools import combinations, permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelkin.llm import queries, tokens
from reelkin.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    refine_packing,
    pack,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    with_clashing_columns,
)
from tests.tables import frame, to_records, to_sorted_tuples


def load(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def pack_token_ids(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def sequence_token_counts(rows):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    token_counts = {}
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == token_counts.get(row["sequence_id"], 0)
        token_counts[row["sequence_id"]] = row["offset"] + row["length"]
    return list(token_counts.values())


def test_pieces_match_direct_tokenization(spark, run_query):
    texts = [*EDGE_CASE_TEXTS, "a " * 4095, "a " * 4096, make_prose(0, 9000)]
    texts += [make_prose(seed, seed * 7) for seed in range(100)]
    result_df = run_query(queries.packed_sequences, documents=documents(spark, texts))
    tokenizer = load(queries.TOKENIZER_FILE)
    expected = []
    for doc_id, text in enumerate(texts):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), 4096)):
            piece = token_ids[start : start + 4096]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece),
                    zlib.crc32(pack_token_ids(piece)),
                )
            )
    assert to_sorted_tuples(result_df.drop("sequence_id", "offset")) == expected
    token_counts = sequence_token_counts(to_records(result_df))
    assert (
        max(token_counts) <= 4096
        and len(token_counts) <= -(-sum(token_counts) // 4096) + 1
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids_on_overflow(monkeypatch, name):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 2000)
    monkeypatch.setattr(tokens, "_BUNDLE_BYTES", 500)
    fragments = [*"aAΣß'.1 \t\n\x0b\x1c\x85  ́😀", "'ll", "<|endoftext|>"]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=seed % 60))
        for seed in range(600)
    ]
    tokenizer = load(name)
    encoded = tokens.CachingTokenizer(tokenizer.to_str()).encode(
        text.encode() for text in texts
    )
    expected = [
        pack_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    assert list(encoded) == expected


def test_local_search_uses_fewer_bins_than_best_fit():
    initial_bins = best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)
    assert (len(initial_bins), len(refine_packing(initial_bins, 10))) == (3, 2)
    rng = random.Random(1)
    pairs = [(rng.randint(260, 370), rng.randint(260, 370)) for _ in range(300)]
    initial_bins = best_fit_decreasing(
        [n for a, b in pairs for n in (a, b, 1000 - a - b)], 1000
    )
    assert (
        len(refine_packing(initial_bins, 1000))
        <= 1.03 * len(pairs)
        < 325
        <= len(initial_bins)
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=25))
def test_local_search_reaches_lower_bound_or_local_optimum(lengths):
    bins = refine_packing([[length] for length in lengths], 30)
    assert sorted(sum(bins, [])) == sorted(lengths) and all(
        0 < sum(b) <= 30 for b in bins
    )
    if len(bins) > -(-sum(lengths) // 30):
        for a, b in permutations(bins, 2):
            for n_removed, n_added in ((0, 1), (1, 1), (1, 2), (2, 1)):
                for removed in combinations(a, n_removed):
                    for added in combinations(b, n_added):
                        new_load = sum(a) - sum(removed) + sum(added)
                        assert not max(sum(a), sum(b)) < new_load <= 30


def test_packs_multiple_groups_with_ties_and_clashing_columns(spark):
    lengths = random.Random(1).choices([5, 5, 5, 17, 40, 41, 99, 100], k=3000)
    pieces_df = frame(
        spark, "doc_id bigint, length bigint", [(None, length) for length in lengths]
    )
    rows = to_records(
        pack(
            with_clashing_columns(pieces_df, "number", "offset"), 100, group_pieces=500
        )
    )
    assert sorted(row["length"] for row in rows) == sorted(lengths)
    token_counts = sequence_token_counts(rows)
    assert (
        max(token_counts) <= 100
        and len(token_counts) <= len(best_fit_decreasing(lengths, 100)) + 6
    )
    assert rows[0]["number"] == "mine"


@pytest.mark.parametrize("group_pieces", [100, 500])
def test_repacking_partial_bins_across_groups_reaches_lower_bound(spark, group_pieces):
    lengths = random.Random(2).choices(range(1, 25), k=6000)
    pieces_df = frame(spark, "length bigint", [(length,) for length in lengths])
    rows = to_records(pack(pieces_df, 100, group_pieces))
    assert sorted(row["length"] for row in rows) == sorted(lengths)
    token_counts = sequence_token_counts(rows)
    assert max(token_counts) == 100 and len(token_counts) == -(-sum(lengths) // 100)


def test_assembled_sequences_preserve_all_rows_including_duplicates(spark):
    docs_df = documents(spark, ["a b", "a b", None], ids=[1, 1, None])
    (sequence,) = to_records(
        assemble_sequences(pack(queries.tokenize_documents(docs_df), 4096))
    )
    token_ids = [*load(queries.TOKENIZER_FILE).encode("a b").ids, 1]
    assert sequence["ids"] == pack_token_ids([*token_ids, *token_ids, 1])
    assert (sequence["doc_ids"], sequence["offsets"]) == ([1, 1, None], [0, 3, 6])


def test_handles_empty_input_and_rejects_oversized_piece(spark):
    assert pack(queries.tokenize_documents(documents(spark, [])), 4096).count() == 0
    with pytest.raises(Exception, match="length 11 is not from 1 to 10"):
        pack(frame(spark, "length bigint", [(11,)]), 10)
