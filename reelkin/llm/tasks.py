"""Helpers for the parts of the corpus operators that run in Python workers on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Item = TypeVar("Item")


def arrow_type(ddl: str) -> pa.DataType:
    """Convert a Spark DDL string to an Arrow type. A column list becomes a struct."""
    return to_arrow_type(DataType.fromDDL(ddl))


def map_texts(
    function: Callable[[Iterator[bytes]], Iterable[Any]], result_type: str
) -> Column:
    """Apply ``function`` to the ``text`` column, one Arrow batch at a time.

    It receives an iterator of UTF-8 texts, with nulls as empty bytes, and yields one value per text.
    """
    arrow_result_type = arrow_type(result_type)

    @F.arrow_udf(result_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(function(text.as_py() or b"" for text in texts)), arrow_result_type
        )

    return process_batch(F.col("text").cast("binary"))


def batch_by_size(
    items: Iterable[Item], size: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Batch consecutive items, yielding each batch as soon as its total size reaches ``limit``."""
    batch, total_size = [], 0
    for item in items:
        batch.append(item)
        total_size += size(item)
        if total_size >= limit:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def group_starts(batch: pa.RecordBatch, key_cols: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of rows with equal values in the integer ``key_cols``."""
    is_start = np.arange(len(batch)) == 0
    for name in key_cols:
        values = np.asarray(batch[name])
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key_cols`` so that no group is split across batches.

    One batch and one group are held in memory, so the caller must bound the group size.
    """
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*buffered, batch])
        last_group_start = group_starts(combined, key_cols)[-1]
        if last_group_start:
            yield combined[:last_group_start]
        buffered = [combined[last_group_start:]]
    yield from buffered


class UnionFind:
    """Union-find over row indices, which lets a task emit one edge per row instead of every pair."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for every ``i``."""
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents
