"""Consecutive row numbering without a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkin.functions.slots import slot_value
from reelkin.operators.joins import lookup_join_all
from reelkin.workspace import checkpoint

_CHUNK_ROWS = 4096


def dense_index(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``idx``, a consecutive zero-based row number in the given order.

    Each range partition is numbered independently, then offset by the row count of the preceding
    partitions. The checkpoint fixes the partition boundaries, which Spark derives by sampling.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_row"), F.count("*")).collect()
    )
    starts = accumulate((row_count for _, _, row_count in partition_stats), initial=0)
    offsets = {
        partition: start - min_id
        for (partition, min_id, _), start in zip(partition_stats, starts)
    }
    offset_list = [
        offsets.get(partition, 0) for partition in range(max(offsets, default=0) + 1)
    ]
    idx = F.col("_row") + slot_value(offset_list, F.col("_range"))
    return partitioned.withColumn("idx", idx).drop("_range", "_row")


def with_previous(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``idx`` and ``previous``, the preceding row as a struct (null for the first row).

    Unlike a window partitioned by key, this spreads a hot key over many tasks. The indexed rows
    are split into chunks, and each chunk also gets a copy of the previous chunk's last row.
    """
    chunk_ids = F.expr(
        f"explode(sequence(idx div {_CHUNK_ROWS}, (idx + 1) div {_CHUNK_ROWS}))"
    )
    previous = F.lag(F.struct(*df.columns)).over(
        Window.partitionBy("_chunk").orderBy("idx")
    )
    lagged = (
        dense_index(df, order_by)
        .withColumn("_chunk", chunk_ids)
        .withColumn("previous", previous)
    )
    return lagged.filter(f"_chunk = idx div {_CHUNK_ROWS}").drop("_chunk")


def as_int32(idx: Column) -> Column:
    """Cast an index to a 32-bit integer, raising an error on overflow."""
    overflow_error = F.raise_error(
        F.format_string("index %d does not fit 32 bits", idx)
    )
    return F.when(idx >= 2**31, overflow_error).otherwise(idx.cast("int"))


def resolve_index(
    df: DataFrame, index: DataFrame, columns: Mapping[str, str], key: str = "id"
) -> DataFrame:
    """Map indexes back to ids. ``columns`` maps each index column to the id column to add."""
    ids = index.select("idx", key)
    return lookup_join_all(
        df, {idx_col: ids.toDF(idx_col, id_col) for idx_col, id_col in columns.items()}
    )
