"""Per-tag matches are merged in tasks of bounded size."""

import numpy as np
import pyarrow as pa

from reelkin.operators import joins, tag_overlap
from tests.costs import measure_peak_bytes, measure_shuffle_bytes, capture_stages


def test_merge_tasks_scale_linearly_with_video_count(spark, monkeypatch):
    monkeypatch.setattr(tag_overlap, "_FINDS_PER_TASK", 1000)
    cores = spark.sparkContext.defaultParallelism

    def count_partitions(num_videos):
        videos_df = spark.range(num_videos).selectExpr(
            "string(id)", "array(string(id % 5)) AS tags"
        )
        return tag_overlap.overlap_neighbors(videos_df).rdd.getNumPartitions()

    assert (count_partitions(50 * cores), count_partitions(100 * cores)) == (
        cores,
        2 * cores,
    )


def test_sort_tasks_scale_linearly_with_video_tag_pairs(spark, monkeypatch):
    monkeypatch.setattr(tag_overlap, "_MEMBERS_PER_TASK", 100, raising=False)
    cores = spark.sparkContext.defaultParallelism

    def get_largest_task_counts(num_videos):
        videos_df = spark.range(num_videos).selectExpr(
            "string(id)", "array(string(id % 5)) AS tags"
        )
        stages = capture_stages(
            spark, lambda: tag_overlap.TagIndex(videos_df, k=20, block_rows=16_384)
        )
        return sorted(stage.numCompleteTasks() for stage in stages)[-2:]

    assert get_largest_task_counts(300 * cores) == [3 * cores] * 2
    assert get_largest_task_counts(600 * cores) == [6 * cores] * 2


def test_hot_tag_videos_are_assigned_to_tiles_without_shuffle(spark, monkeypatch):
    videos_df = spark.range(5000).selectExpr(
        "string(id)", "array('common', string(id % 5)) AS tags"
    )
    index = tag_overlap.TagIndex(videos_df, k=20, block_rows=16_384)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    monkeypatch.setattr(joins, "UNSALTED_BYTES", 1000)

    def assign_tiles():
        assert len(index.addressed(index.members)["videos"].collect()) == 10_000

    assert measure_shuffle_bytes(spark, assign_tiles) == 0


def test_tile_streams_matches_without_buffering_all_results():
    indices = np.arange(40_000)
    ids = indices.astype(str)
    tags = indices // 100
    batch_sizes = []
    tag_sets = pa.table({"id": ids, "tags": tags[:, None].tolist()})
    videos = pa.table(
        {
            "block": tags.astype(str),
            "id": ids,
            "size": tags * 0 + 1,
            "commoner": tags * 0,
        }
    )
    batches = tag_overlap._top_k_in_tile(videos, videos, tag_sets, k=20)
    peak_bytes = measure_peak_bytes(lambda: batch_sizes.extend(map(len, batches)))
    assert sum(batch_sizes) == 800_000
    assert peak_bytes < 32 * sum(batch_sizes)
