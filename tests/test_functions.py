"""Tests for column expressions on hand-picked and exhaustive inputs."""

import json
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from reelkin.functions.entries import encode_neighbor, entry_score, entry_target
from reelkin.functions.vectors import cosine, dot, l2_norm, round_score, unrolled_dot
from reelkin.operators.arrays import to_scaled_scores
from tests import brute_force


def evaluate(spark, expression, **columns):
    return (
        spark.createDataFrame(pa.table(columns))
        .select(expression)
        .toArrow()[0]
        .to_pylist()
    )


def test_vector_arithmetic(spark):
    pairs = {"x": [[3.0, 4.0], [1.0, 1.0], [0.0, 0.0], None], "y": [[2.0, 0.0]] * 4}
    sqrt2_float32 = float(np.float32(math.sqrt(2)))
    assert evaluate(spark, dot("x", "y"), **pairs) == [6, 2, 0, None]
    assert evaluate(spark, unrolled_dot("x", "y", 2), **pairs) == [6, 2, 0, None]
    assert evaluate(spark, l2_norm("x"), **pairs) == [5, sqrt2_float32, 0, None]
    assert evaluate(spark, cosine("x", "y"), **pairs) == [
        0.6,
        1 / sqrt2_float32,
        None,
        None,
    ]


def test_dot_raises_on_vector_length_mismatch(spark):
    with pytest.raises(SparkRuntimeException, match="lengths differ: 1 and 2"):
        spark.range(1).select(dot(F.lit([1.0]), F.lit([1.0, 2.0]))).collect()


def test_spark_and_numpy_round_halfway_values_identically(spark):
    midpoints = (np.arange(-10_000, 10_000) + 0.5) / 10_000
    scores = np.concatenate(
        [midpoints, np.nextafter(midpoints, 2), np.nextafter(midpoints, -2)]
    )
    expected = [brute_force.round_score(score) for score in scores]
    assert evaluate(spark, round_score("score"), score=scores) == expected
    assert (to_scaled_scores(scores) / 10_000).tolist() == expected


def test_neighbor_encoding_formats_and_round_trips_every_score(spark):
    scores = [step / 10_000 for step in range(-10_000, 10_001)]
    formatted_scores = [
        f"{s * 10_000:.0f}.0E-4" if 0 < abs(s) < 0.001 else repr(s) for s in scores
    ]
    entry = encode_neighbor(F.lit("AB-14"), F.col("score"))
    assert evaluate(spark, entry, score=scores) == [
        f"AB-14-{text}" for text in formatted_scores
    ]
    assert evaluate(spark, entry, score=[-0.0]) == ["AB-14-0.0"]
    assert evaluate(spark, entry_score(entry), score=scores) == scores
    assert set(evaluate(spark, entry_target(entry), score=scores)) == {"AB-14"}


def test_entries_without_score_suffix_are_parsed_as_ids(spark):
    entries = ["AB-14", "v-0.5\n", "v-12.5", "v-0.", "v-٠.٥", ""]
    assert evaluate(spark, entry_target("entry"), entry=entries) == entries
    assert evaluate(spark, entry_score("entry"), entry=entries) == [None] * len(entries)
