"""Tests for exact shard sizes and sampling distributions."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelkin.llm import queries, sharding
from reelkin.llm.sharding import (
    communication_matrix,
    hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_physical_plan,
    with_clashing_columns,
)
from tests.tables import frame, to_records, to_sorted_tuples


def assert_exact_layout(rows, num_shards):
    positions = sorted((row["slot"], row["shard"]) for row in rows)
    assert positions == [divmod(position, num_shards) for position in range(len(rows))]


def sample_counts(spark, successes, population, sample_size, num_trials):
    params = [
        F.lit(value).cast("long") for value in (successes, population, sample_size)
    ]
    samples_df = spark.range(num_trials).select(
        hypergeometric(*params, F.col("id")).alias("count")
    )
    return samples_df.toArrow()["count"].to_numpy()


@pytest.mark.parametrize(
    "good, population, taken", [(7, 20, 9), (19, 20, 19), (0, 5, 3), (0, 0, 0)]
)
def test_small_samples_follow_hypergeometric_distribution(
    spark, good, population, taken
):
    observed = Counter(sample_counts(spark, good, population, taken, 20_000).tolist())
    for count in range(taken + 1):
        num_combinations = math.comb(good, count) * math.comb(
            population - good, taken - count
        )
        expected = 20_000 * num_combinations / math.comb(population, taken)
        assert abs(observed[count] - expected) <= 4 * math.sqrt(expected)


def test_samples_from_trillion_rows_have_expected_mean_and_stddev(spark):
    counts = sample_counts(spark, 10**12 // 4, 10**12, 40_000, 1000)
    assert counts.mean() == pytest.approx(10_000, abs=11)
    assert counts.std() == pytest.approx(math.sqrt(7_500), rel=0.1)


def test_communication_matrix_marginals_match_block_and_shard_sizes(spark):
    sizes = [block * 37 % 101 * (block % 5 > 0) for block in range(64)]
    sizes_df = frame(
        spark, "block bigint, count bigint", [b for b in enumerate(sizes) if b[1]]
    )
    actual = collect_by_id(communication_matrix(sizes_df, 6, 7, seed=1), "block")
    matrix = np.array([actual[block]["counts"] for block in range(64)])
    assert matrix.min() == 0 and matrix.sum(axis=1).tolist() == sizes
    assert matrix.sum(axis=0).tolist() == [
        len(range(shard, sum(sizes), 7)) for shard in range(7)
    ]


def test_shuffle_is_uniform_and_depends_only_on_seed(spark):
    df = spark.range(8003).toDF("doc_id")
    shuffled = collect_by_id(shuffle_into_shards(df, 8, block_rows=200))
    assert_exact_layout(shuffled.values(), 8)
    cells = Counter(
        (i * 8 // 8003, row["shard"], row["slot"] // 251) for i, row in shuffled.items()
    )
    chi_square = sum(
        (count - 8003 / 256) ** 2 / (8003 / 256) for count in cells.values()
    )
    assert len(cells) == 256 and 150 < chi_square < 300
    assert (
        collect_by_id(shuffle_into_shards(df.repartition(5), 8, block_rows=200))
        == shuffled
    )
    reseeded = collect_by_id(shuffle_into_shards(df, 8, seed=7, block_rows=200))
    assert sum(reseeded[i] == shuffled[i] for i in shuffled) < 10


def test_shuffle_preserves_sizes_and_checksums_of_edge_case_texts(spark, run_query):
    result = run_query(
        queries.shuffled_shards, documents=documents(spark, EDGE_CASE_TEXTS)
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
    actual = collect_by_id(result)
    assert_exact_layout(actual.values(), 8)
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        data = (text or "").encode()
        expected = {
            "size": len(data) + 1,
            "text_crc32": zlib.crc32(data),
            "grown_shard": None,
        }
        assert expected.items() <= actual[doc_id].items()


def test_sizes_and_checksums_are_computed_after_shuffle(spark, run_query, monkeypatch):
    def shuffle_and_corrupt(df, num_shards):
        # Simulate data corruption during the shuffle.
        return shuffle_into_shards(df, num_shards).withColumn(
            "text", F.expr("text || '!'")
        )

    monkeypatch.setattr(queries, "shuffle_into_shards", shuffle_and_corrupt)
    (row,) = to_records(
        run_query(queries.shuffled_shards, documents=documents(spark, ["one"]))
    )
    assert (row["size"], row["text_crc32"]) == (5, zlib.crc32(b"one!"))


@pytest.mark.parametrize("count", [0, 3, 30])
def test_shuffle_handles_duplicates_null_ids_and_column_name_collisions(spark, count):
    docs = documents(spark, ["same"] * count, ids=[None, 1, 1] * (count // 3))
    docs = with_clashing_columns(docs, "shard", "slot", "bucket").selectExpr(
        "*", "map(1, 2) AS m"
    )
    rows = to_records(shuffle_into_shards(docs, 8, block_rows=4))
    assert len(rows) == count and all(
        row["block"] == row["a.b"] == "mine" for row in rows
    )
    assert_exact_layout(rows, 8)


def test_hot_key_and_duplicate_rows_do_not_skew_blocks(spark, monkeypatch):
    block_sizes = []

    def communication_matrix_spy(sizes_df, *args):
        block_sizes.extend(row["count"] for row in to_records(sizes_df))
        return communication_matrix(sizes_df, *args)

    monkeypatch.setattr(sharding, "communication_matrix", communication_matrix_spy)
    # A third of the rows have a null ID, and another third are duplicates of a single row.
    df = spark.range(6000).selectExpr(
        "array(id, NULL, -1)[int(id % 3)] AS doc_id",
        "if(id % 3 = 2, '', string(id)) AS text",
    )
    shuffled = shuffle_into_shards(df, 8, block_rows=200).toArrow()
    assert sum(block_sizes) == 6000 and max(block_sizes) <= 400
    assert_exact_layout(to_records(shuffled), 8)
    assert to_sorted_tuples(shuffled.select(df.columns)) == to_sorted_tuples(df)
    assert to_sorted_tuples(
        shuffle_into_shards(df.repartition(5), 8, block_rows=200)
    ) == to_sorted_tuples(shuffled)


def test_rows_differing_only_in_null_position_shuffle_deterministically(spark):
    rows = [(i, *values) for i in range(50) for values in (("a", None), (None, "a"))]
    forward_df, reversed_df = (
        frame(spark, "doc_id bigint, lang string, source string", ordered).coalesce(1)
        for ordered in (rows, rows[::-1])
    )
    assert to_sorted_tuples(shuffle_into_shards(forward_df, 4)) == to_sorted_tuples(
        shuffle_into_shards(reversed_df, 4)
    )


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        shuffle_into_shards(spark.range(100).toDF("doc_id"), 2), str(tmp_path / "out")
    )
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(50))
