"""Co-partition several DataFrames into bounded tiles and process one tile per task."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelkin.operators.arrays import run_slices, to_matrix
from reelkin.workspace import limit_arrow_batch_size

Batches = Iterator[pa.RecordBatch]


def map_tiles(
    kernel: Callable[..., Batches], schema: str, tiles: int, **sides: DataFrame
) -> DataFrame:
    """Run ``kernel`` on every tile, passing it one Arrow table per named side.

    Each side needs a ``tile`` column from 0 to ``tiles - 1``, and the caller must size the tiles
    to fit in task memory. Unlike a cogroup, this needs no sort, runs each tile in its own task
    and lets the kernel stream its output.
    """
    side_schemas, partitioned = _partition_by_tile(sides, tiles)

    def process_tile(batches: Batches) -> Batches:
        buffers = {side: [] for side in side_schemas}
        for batch in batches:
            for side_id, (side, columns) in enumerate(side_schemas.items()):
                side_batch = pa.record_batch(
                    {name: batch[f"{side}_{name}"] for name in columns}
                )
                buffers[side].append(
                    side_batch.filter(pc.equal(batch["side"], side_id))
                )
        if any(buffers.values()):
            tables = {
                side: pa.table(pa.concat_batches(buffers.pop(side)))
                for side in side_schemas
            }
            yield from kernel(**tables)

    return partitioned.mapInArrow(process_tile, schema)


def stream_tiles(
    kernel: Callable[..., Batches], schema: str, tiles: int, **sides: DataFrame
) -> DataFrame:
    """Like :func:`map_tiles`, but pass each side as an iterator of non-empty batches.

    The kernel must consume the sides in argument order, and only the data it retains has to fit
    in task memory. A side with a ``part`` column is sorted by that column.
    """
    side_schemas, partitioned = _partition_by_tile(sides, tiles)
    limit_arrow_batch_size(partitioned.sparkSession)

    def split_by_side(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            side_ids = np.asarray(batch["side"])
            for run in run_slices(side_ids):
                side, columns = list(side_schemas.items())[side_ids[run.start]]
                side_batch = pa.record_batch(
                    {name: batch[f"{side}_{name}"] for name in columns}
                )
                yield side_ids[run.start], side_batch[run]

    def process_tile(batches: Batches) -> Batches:
        side_batches = split_by_side(batches)
        lookahead = next(side_batches, None)

        def read_side(side_id: int) -> Batches:
            nonlocal lookahead
            while lookahead is not None and lookahead[0] <= side_id:
                if lookahead[0] == side_id:
                    yield lookahead[1]
                lookahead = next(side_batches, None)

        yield from kernel(
            **{side: read_side(side_id) for side_id, side in enumerate(side_schemas)}
        )
        deque(side_batches, maxlen=0)
        # Release unused Arrow memory, since the Python worker is reused across tasks.
        pa.default_memory_pool().release_unused()

    part_columns = [
        f"{side}_part" for side, columns in side_schemas.items() if "part" in columns
    ]
    return partitioned.sortWithinPartitions("side", *part_columns).mapInArrow(
        process_tile, schema
    )


def collect_table(batches: Batches) -> pa.Table | None:
    """Collect a side's batches into one table, or return None if there are none."""
    copies = [_copy_batch(batch) for batch in batches]
    return pa.Table.from_batches(copies) if copies else None


def collect_vectors(
    batches: Iterable[pa.RecordBatch],
) -> tuple[pa.Table, np.ndarray] | None:
    """Like :func:`collect_table`, but return ``features`` as a separate matrix built in place."""
    buffer, copies = bytearray(), []
    for batch in batches:
        matrix = to_matrix(batch["features"])
        buffer += matrix.data
        copies.append(_copy_batch(batch.drop_columns("features")))
    if not copies:
        return None
    table = pa.Table.from_batches(copies).combine_chunks()
    return table, np.frombuffer(buffer, matrix.dtype).reshape(len(table), -1)


def _copy_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Copy a batch, since a view would keep alive the buffer shared by all incoming columns."""
    return batch.take(np.arange(len(batch)))


def _partition_by_tile(
    sides: Mapping[str, DataFrame], tiles: int
) -> tuple[dict, DataFrame]:
    """Return each side's schema and the union of all sides, with one partition per tile."""
    side_schemas = {side: dict(df.drop("tile").dtypes) for side, df in sides.items()}

    def align_schema(side_id: int, current_side: str) -> DataFrame:
        columns = []
        for side, dtypes in side_schemas.items():
            for name, dtype in dtypes.items():
                value = f"`{name}`" if side == current_side else _placeholder_sql(dtype)
                columns.append(f"{value} AS {side}_{name}")
        return sides[current_side].selectExpr(
            "int(tile) AS tile", f"{side_id}Y AS side", *columns
        )

    combined = reduce(
        DataFrame.union,
        [align_schema(side_id, side) for side_id, side in enumerate(side_schemas)],
    )
    return side_schemas, combined.repartitionById(tiles, "tile").drop("tile")


def _placeholder_sql(dtype: str) -> str:
    """Return a placeholder SQL expression for another side's column.

    Arrays are left empty because Arrow's writer takes quadratic time on consecutive null lists.
    """
    return f"cast({'array()' if dtype.startswith('array') else 'NULL'} AS {dtype})"
