"""Sparse cosine search scores streamed candidates against blocks of queries."""

from reelkin.operators.co_rating import co_rated_neighbors
from reelkin.operators.parcels import unpack_parts
from reelkin.operators.sparse_cosine import (
    GridConfig,
    sparse_neighbors,
    partition_into_tiles,
)
from tests.costs import measure_shuffle_bytes
from tests.tables import to_sorted_tuples


def test_fine_grid_has_bounded_shuffle_bytes_per_rating(spark):
    ratings_df = spark.range(100_000).selectExpr(
        "id div 10 AS user_id",
        "pmod(xxhash64(id), 200) * 10 + id % 10 AS movie_id",
        "id % 9 / 2 + 0.5 AS rating",
    )
    actual = []

    def run_search():
        actual.extend(
            to_sorted_tuples(
                co_rated_neighbors(ratings_df, grid=GridConfig(block_entries=8000))
            )
        )

    assert measure_shuffle_bytes(spark, run_search) < 100_000 * 160
    assert actual == to_sorted_tuples(co_rated_neighbors(ratings_df))


def test_breaks_ties_by_lowest_id_across_candidate_batches(spark):
    entries_df = spark.range(600).selectExpr(
        "string(id)", "'word' AS feature", "1 AS weight"
    )
    neighbors_df = sparse_neighbors(
        entries_df.filter("id = '1'"), entries_df, 3, GridConfig(block_entries=40)
    )
    assert to_sorted_tuples(neighbors_df.select("rank", "neighbor_id")) == [
        (1, "0"),
        (2, "10"),
        (3, "100"),
    ]


def test_serialization_does_not_shuffle_tile_list_per_entry(spark):
    entries_df = spark.range(60_000).selectExpr(
        "id div 20 AS id", "id % 997 AS feature", "1 AS weight"
    )

    def measure_shuffle(block_entries):
        _, parcels_df, _ = partition_into_tiles(
            entries_df, entries_df, GridConfig(block_entries=block_entries)
        )
        return measure_shuffle_bytes(spark, parcels_df.count)

    assert measure_shuffle(500) - measure_shuffle(60_000) < 60_000 * 30


def test_preserves_neighbors_when_grid_rows_exceed_bitmask_word_size(spark):
    entries_df = spark.range(2800).selectExpr(
        "id div 4 AS id", "id % 311 AS feature", "id AS weight"
    )
    neighbors_df = sparse_neighbors(
        entries_df, entries_df.filter("id < 20"), 3, GridConfig(block_entries=40)
    )
    assert to_sorted_tuples(neighbors_df) == to_sorted_tuples(
        sparse_neighbors(entries_df, entries_df.filter("id < 20"), 3)
    )


def test_part_size_is_bounded_with_few_queries_and_many_candidates(spark):
    num_entries = 60_000 * spark.sparkContext.defaultParallelism
    entries_df = spark.range(num_entries).selectExpr(
        "id div 5 AS id", "id % 5 AS feature", "1 AS weight"
    )
    _, parcels_df, _ = partition_into_tiles(
        entries_df.filter("id = 0"), entries_df, GridConfig()
    )
    part_sizes = [
        len(part)
        for part in unpack_parts(parcels_df.toArrow().sort_by("part").to_batches())
    ]
    assert sum(part_sizes) == num_entries and max(part_sizes) < 40_000
