"""Compressed columnar blobs (parcels) for sending rows to many tiles in bulk."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.arrays import chunk_slices, run_slices
from reelkin.operators.tiles import Batches

PARCEL_SCHEMA = "tile bigint, part bigint, parcel binary"
_BUFFER_BYTES = 2**23
_PARCEL_BYTES = 2**22
_BATCH_ROWS = 4096
_BATCH_BYTES = 5 * 2**20


def to_parcels(
    df: DataFrame,
    resolve_tiles: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
) -> DataFrame:
    """Pack rows into ``(tile, part, parcel)``, replicating each row to all of its ``tiles``.

    A parcel holds rows from one ``part``, sorted by ``id``, without the ``tiles`` and ``part``
    columns. If the input has no ``part`` column, neither does the output. If tiles are encoded
    in a compact form, pass ``resolve_tiles`` to replace it with ``tiles`` in each batch.
    """
    if "part" not in df.columns:
        return to_parcels(df.withColumn("part", F.lit(0)), resolve_tiles).drop("part")

    def pack_partition(batches: Batches) -> Batches:
        yield from pack_batches(
            map(resolve_tiles, batches) if resolve_tiles else batches
        )
        # The worker loads a tile next, and NumPy cannot reuse memory retained by Arrow's pool.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(pack_partition, PARCEL_SCHEMA)


def pack_batches(batches: Batches) -> Batches:
    """Pack batches into ``(tile, part, parcel)`` within a task. See :func:`to_parcels`."""
    for table in _buffer_batches(batches):
        table = table.combine_chunks()
        sort_indices = np.asarray(
            pc.sort_indices(table, [("part", "ascending"), ("id", "ascending")])
        )
        for part_slice in run_slices(np.asarray(table["part"])[sort_indices]):
            yield from _pack_by_tile(table, sort_indices[part_slice])


def serialize_parcel(table: pa.Table) -> bytes:
    """Losslessly serialize a table of flat columns and numeric lists to Parquet bytes."""
    list_cols = [field.name for field in table.schema if pa.types.is_list(field.type)]
    int_cols = [field.name for field in table.schema if pa.types.is_integer(field.type)]
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        compression="zstd",
        use_dictionary=[
            name for name in table.column_names if name not in list_cols + int_cols
        ],
        use_byte_stream_split=[
            *int_cols,
            *(f"{name}.list.element" for name in list_cols),
        ],
        write_statistics=False,
    )
    return sink.getvalue().to_pybytes()


def deserialize_parcels(batches: Batches) -> Iterator[pa.Table]:
    """Lazily deserialize each ``parcel`` into an Arrow table."""
    return (_read_parcel(parcel) for batch in batches for parcel in batch["parcel"])


def unpack_batches(batches: Batches, row_bytes: int = 0) -> Batches:
    """Yield the rows of all parcels in fixed-size batches. The last batch may be smaller.

    Pass ``row_bytes`` to reduce the batch size for wide rows.
    """
    batch_size = min(_BATCH_ROWS, _BATCH_BYTES // max(1, row_bytes) + 1)
    buffer, buffered_rows = [], 0
    for table in deserialize_parcels(batches):
        while len(table):
            buffer.append(table[: batch_size - buffered_rows])
            table = table[len(buffer[-1]) :]
            buffered_rows = buffered_rows + len(buffer[-1])
            if buffered_rows == batch_size:
                combined = pa.concat_tables(buffer).combine_chunks()
                buffer = []
                buffered_rows = 0
                yield from combined.to_batches()
    if buffer:
        yield from pa.concat_tables(buffer).combine_chunks().to_batches()


def unpack_parts(batches: Batches) -> Iterator[pa.Table]:
    """Yield one table per ``part``. The input parcels must be sorted by ``part``."""
    parcels = (
        row
        for batch in batches
        for row in zip(batch["part"].to_pylist(), batch["parcel"])
    )
    for _, group in groupby(parcels, itemgetter(0)):
        yield pa.concat_tables(_read_parcel(parcel) for _, parcel in group)


def _read_parcel(parcel: pa.Scalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(parcel.as_buffer())).read(use_threads=False)


def _buffer_batches(batches: Batches) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pack_by_tile(table: pa.Table, indices: np.ndarray) -> Batches:
    """Pack the rows at ``indices`` by tile, in order, copying only one parcel's data at a time."""
    tiles = table["tiles"].take(indices).combine_chunks()
    part = table["part"][indices[0]].as_py()
    row_indices = np.asarray(pc.list_parent_indices(tiles))
    tile_ids = np.asarray(pc.list_flatten(tiles))
    tile_order = np.argsort(tile_ids, kind="stable")
    payload = table.drop_columns(["tiles", "part"])
    row_indices = indices[row_indices[tile_order]]
    tile_ids = tile_ids[tile_order]
    rows_per_parcel = _PARCEL_BYTES * len(payload) // payload.nbytes + 1
    for run in run_slices(tile_ids):
        keys = {"tile": [int(tile_ids[run.start])], "part": [part]}
        for chunk in chunk_slices(run.stop - run.start, rows_per_parcel):
            yield pa.record_batch(
                keys
                | {"parcel": [serialize_parcel(payload.take(row_indices[run][chunk]))]}
            )
