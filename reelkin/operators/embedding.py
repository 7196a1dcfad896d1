"""Validation, aggregation and tag-based embedding of vector tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.vectors import all_finite, is_nonzero
from reelkin.operators.arrays import (
    accumulate_runs,
    chunk_slices,
    list_lengths,
    index_in,
    to_matrix,
    to_vectors,
)
from reelkin.operators.joins import lookup_join

VECTOR_WIDTH = 300
MAX_BROADCAST_VALUES = 2**24
_ROWS_PER_STEP = 1024


def filter_valid_vectors(
    df: DataFrame, width: int = VECTOR_WIDTH, strict: bool = False
) -> DataFrame:
    """Keep rows whose ``features`` is a nonzero vector of ``width`` finite values.

    In ``strict`` mode, a dimension mismatch fails the job and reports the vector's ``id``.
    """
    has_valid_width = F.size("features") == width
    if strict:
        error_message = F.format_string(
            f"vector %s has %d values, expected {width}", "id", F.size("features")
        )
        has_valid_width = F.assert_true(
            has_valid_width | F.isnull("features"), error_message
        ).isNull()
    return df.filter(
        F.when(has_valid_width, all_finite("features") & is_nonzero("features"))
    )


def find_dimension_mismatches(df: DataFrame, width: int = VECTOR_WIDTH) -> DataFrame:
    """Return ``(id, length)`` for every vector that does not have ``width`` values."""
    lengths = df.select("id", F.array_size("features").alias("length"))
    return lengths.filter(F.col("length") != width)


def sum_vectors(df: DataFrame, key: str) -> DataFrame:
    """Sum ``features`` element-wise per non-null ``key``, in double precision.

    Each partition is pre-aggregated before the shuffle, and no group is ever held in memory.
    """
    schema = f"{key} {df.schema[key].dataType.simpleString()}, features array<double>"
    keyed = df.select(key, "features").filter(F.col(key).isNotNull())
    partial_sums = keyed.sortWithinPartitions(key).mapInArrow(
        _sum_sorted_vectors, schema
    )
    return (
        partial_sums.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(_sum_sorted_vectors, schema)
    )


class TagEmbedder:
    """Embeds each video as the mean of its tag vectors.

    A tag model of up to ``MAX_BROADCAST_VALUES`` values is broadcast, which avoids shuffling
    the videos. Larger models fall back to a join.
    """

    def __init__(self, tag_vectors: DataFrame, width: int = VECTOR_WIDTH) -> None:
        self._tag_vectors = tag_vectors.select("tag", "features")
        self._width = width
        max_rows = MAX_BROADCAST_VALUES // width
        head = self._tag_vectors.limit(max_rows + 1).toArrow()
        if (list_lengths(head["features"]) != width).any():
            raise ValueError(f"every tag vector must have {width} values")
        sc = tag_vectors.sparkSession.sparkContext
        self._shared = (
            sc.broadcast(head.combine_chunks()) if len(head) <= max_rows else None
        )

    def embed(self, videos: DataFrame) -> DataFrame:
        """Add ``tag_count``, ``known_count`` and ``features`` to rows with ``id`` and ``tags``.

        Duplicate tags count once per occurrence. Unknown and null tags count as zero vectors.
        """
        counted = videos.withColumn(
            "tag_count", F.coalesce(F.array_size("tags"), F.lit(0))
        )
        return (
            self._by_join(counted)
            if self._shared is None
            else self._by_broadcast(counted)
        )

    def _by_broadcast(self, videos: DataFrame) -> DataFrame:
        broadcast_model, width = self._shared, self._width

        def average_tag_vectors(tags: pa.Array) -> pa.Array:
            model = broadcast_model.value
            lengths = list_lengths(tags)
            tag_indices = index_in(pc.list_flatten(tags), model["tag"].combine_chunks())
            video_indices = np.repeat(np.arange(len(tags)), lengths)[tag_indices >= 0]
            tag_indices = tag_indices[tag_indices >= 0]
            sums = np.zeros((len(tags), width))
            for chunk in chunk_slices(len(tag_indices), _ROWS_PER_STEP):
                accumulate_runs(
                    sums,
                    video_indices[chunk],
                    to_matrix(model["features"])[tag_indices[chunk]],
                )
            sums /= np.maximum(lengths, 1)[:, None]
            known_counts = np.bincount(video_indices, minlength=len(tags)).astype(
                np.int32
            )
            fields = {"known_count": known_counts, "features": to_vectors(sums)}
            return pa.record_batch(fields).to_struct_array()

        # Mark the UDF nondeterministic so that filter pushdown does not evaluate it twice.
        mean_udf = F.arrow_udf(
            average_tag_vectors, "known_count int, features array<double>"
        ).asNondeterministic()
        embedded = videos.withColumn("_mean", mean_udf(F.coalesce("tags", F.array())))
        return embedded.select("*", "_mean.*").drop("_mean")

    def _by_join(self, videos: DataFrame) -> DataFrame:
        # Append 1 to every vector so that the same sum also counts the known tags.
        augmented_vectors = self._tag_vectors.withColumn(
            "features", F.expr("array_append(features, 1F)")
        )
        video_tags = lookup_join(
            videos.select("id", F.explode("tags").alias("tag")),
            augmented_vectors,
            "tag",
        )
        sums = F.coalesce("_sums", F.array_repeat(F.lit(0.0), self._width + 1))
        divisor = F.greatest("tag_count", F.lit(1))
        summed = videos.join(
            sum_vectors(video_tags, "id").toDF("id", "_sums"), "id", "left"
        )
        return summed.withColumns(
            {
                "known_count": sums[self._width].cast("int"),
                "features": F.transform(
                    F.slice(sums, 1, self._width), lambda x: x / divisor
                ),
            }
        ).drop("_sums")


def _sum_sorted_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum sorted ``(key, features)`` rows per key. A key may span batch boundaries."""
    pending = None
    for batch in (
        source[chunk]
        for source in batches
        for chunk in chunk_slices(len(source), _ROWS_PER_STEP)
    ):
        encoded = batch[0].dictionary_encode()
        keys = encoded.dictionary
        vectors = to_matrix(batch[1])
        sums = np.zeros((len(keys), vectors.shape[1]))
        accumulate_runs(sums, np.asarray(encoded.indices), vectors)
        if pending is not None and pending[0][0] == keys[0]:
            sums[:1] += to_matrix(pending[1])
        elif pending is not None:
            yield pending
        summed = pa.record_batch([keys, to_vectors(sums)], batch.schema.names)
        yield summed[:-1]
        pending = summed[-1:]
    if pending is not None:
        yield pending
