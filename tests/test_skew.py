"""Skew handling splits hot keys across partitions without changing results."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from reelkin.operators import joins, sparse_cosine, tag_overlap
from reelkin.operators.co_rating import co_rated_neighbors
from reelkin.operators.embedding import sum_vectors
from reelkin.operators.indexing import as_int32, dense_index, resolve_index
from reelkin.operators.joins import SkewAwareLookup, lookup_join
from reelkin.operators.ranking import top_per_group
from reelkin.operators.sparse_cosine import GridConfig
from reelkin.operators.tag_overlap import overlap_neighbors
from reelkin.queries import recommendations
from tests.tables import assert_matches_sql, assert_same_rows, frame, to_sorted_tuples


@pytest.fixture
def unadapted(spark):
    """Return a session with auto-broadcast joins and AQE disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    return session


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, salted_joins, how):
    rows = [(key, "copy") for key in [1] * 40 + [None] * 20 + [2, 3] + [9] * 12]
    facts_df = frame(spark, "key int, note string", rows)
    lookup_df = frame(
        spark, "key int, name string", [(1, "hot"), (2, "cold"), (4, "unused")]
    )
    assert_same_rows(
        lookup_join(facts_df, lookup_df, "key", how),
        facts_df.join(lookup_df, "key", how),
    )


def test_salted_lookup_supports_unhashable_columns(spark, salted_joins):
    facts_df = spark.range(20).selectExpr("1 AS key", "struct(map(id, id)) AS nested")
    assert lookup_join(facts_df, spark.range(3).toDF("key"), "key").count() == 20


def test_salting_distributes_duplicate_rows_across_partitions(
    unadapted, salted_joins, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    duplicates_df = unadapted.range(6400, numPartitions=64).select(
        (F.col("id") * 0).alias("key")
    )
    joined_df = lookup_join(duplicates_df, unadapted.range(10).toDF("key"), "key")
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6400
    assert max(partition_sizes) < 6400 / 3


def test_reused_lookup_shuffles_fact_table_once(unadapted, salted_joins, capsys):
    facts_df = unadapted.range(90).selectExpr("if(id < 30, 0, id) AS key", "id AS fact")
    lookup_df = unadapted.range(50).selectExpr("id AS key", "-id AS value")

    with SkewAwareLookup(facts_df, "key") as lookup:
        joined_df = lookup.join(lookup_df)
        assert_same_rows(joined_df, facts_df.join(lookup_df, "key"))
        joined_df.explain()
        plan = capsys.readouterr().out
        assert "InMemoryTableScan" in plan and plan.count("ENSURE_REQUIREMENTS") == 1
    lookup.join(lookup_df).explain()
    assert "InMemoryTableScan" not in capsys.readouterr().out


def test_salted_top_per_group_ranks_correctly_for_large_k(spark):
    df = spark.range(30_000).selectExpr("id < 10 AS small", "id")
    top_df = top_per_group(df, ["small"], [F.desc("id")], 1500)
    hot_key_rows = [(False, 30_000 - rank, rank) for rank in range(1, 1501)]
    assert_same_rows(
        top_df, hot_key_rows + [(True, 10 - rank, rank) for rank in range(1, 11)]
    )


def test_dense_index_spans_partitions_and_resolves_to_original_ids(unadapted):
    ids_df = unadapted.range(1000).select(F.col("id").cast("string"))
    index_df = dense_index(ids_df, ["id"])
    assert to_sorted_tuples(index_df.select("idx", "id")) == list(
        enumerate(sorted(map(str, range(1000))))
    )
    edges_df = frame(unadapted, "a bigint, b bigint", [(2, 999)])
    resolved_df = resolve_index(edges_df, index_df, {"a": "id", "b": "neighbor_id"})
    assert to_sorted_tuples(resolved_df.select("id", "neighbor_id")) == [("10", "999")]
    assert dense_index(ids_df.filter("id = ''"), ["id"]).count() == 0


def test_as_int32_raises_on_overflow(spark):
    with pytest.raises(SparkRuntimeException, match="2147483648 does not fit"):
        spark.range(2**31 - 1, 2**31 + 1).select(as_int32(F.col("id"))).collect()


def test_sum_vectors_aggregates_across_batches_and_partitions(unadapted):
    df = unadapted.range(600, numPartitions=20).selectExpr(
        "if(id % 2 = 0, 0, nullif(id % 30, 1)) AS key",
        "array(1F, float(id)) AS features",
    )
    expected_df = (
        df.dropna().groupBy("key").agg(F.expr("array(sum(1D), sum(features[1]))"))
    )
    assert_same_rows(sum_vectors(df, "key"), expected_df)


def test_tag_overlap_breaks_ties_by_lowest_id(spark):
    videos = [(f"v{i:03}", ["common", "usual", f"own{i}"]) for i in range(300)]
    neighbors_df = overlap_neighbors(
        frame(spark, "id string, tags array<string>", videos), k=2
    )
    lowest_ids = ["v000", "v001", "v002"]
    expected = [
        (video_id, rank, neighbor_id, 2, 0.5)
        for video_id, _ in videos
        for rank, neighbor_id in enumerate(
            [neighbor_id for neighbor_id in lowest_ids if neighbor_id != video_id][:2],
            1,
        )
    ]
    assert to_sorted_tuples(neighbors_df) == expected


def test_splitting_hot_movies_and_long_histories_preserves_results(odd):
    grid = GridConfig(tile_products=2000, block_entries=30)
    neighbors_df = co_rated_neighbors(odd.current_ratings(), grid=grid)
    assert_matches_sql(
        neighbors_df, odd.root, recommendations.CO_RATED_MOVIE_NEIGHBORS_SQL
    )


def test_shuffled_rows_scale_quadratically_with_history_length(spark):
    def count_shuffled_rows(num_ratings):
        history_df = spark.range(num_ratings).selectExpr(
            "id", "1 AS feature", "3 AS weight"
        )
        return sparse_cosine.partition_into_tiles(
            history_df, history_df, GridConfig(tile_products=10**6)
        )[0].count()

    assert (count_shuffled_rows(10_000), count_shuffled_rows(20_000)) == (
        100_000,
        400_000,
    )


def test_shuffled_entries_scale_linearly_with_tag_count(spark):
    def count_shuffled_entries(num_tags):
        tags_expr = f"sequence(1, {num_tags})::array<string> AS tags"
        videos_df = spark.range(10).selectExpr("string(id)", tags_expr)
        index = tag_overlap.TagIndex(videos_df, k=20, block_rows=16_384)
        tile_inputs = index.addressed(index.members)
        return (
            tile_inputs["videos"].count()
            + tile_inputs["sets"].select(F.explode("tags")).count()
        )

    assert count_shuffled_entries(2000) == 2 * count_shuffled_entries(1000)
