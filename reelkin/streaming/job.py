"""File source, base class and idempotent write helpers shared by all streaming jobs."""

from __future__ import annotations

import posixpath
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelkin.sources.files import Location
from reelkin.sources.keyed_store import KeyedStore
from reelkin.sources.tables import SCHEMAS
from reelkin.workspace import checkpoint

MAX_BATCH_BYTES = 64 * 2**30


@dataclass(frozen=True)
class FileSource:
    """A streaming source backed by a Parquet directory or a single Parquet file.

    Each micro-batch is limited to ``files_per_batch`` files, or to ``MAX_BATCH_BYTES`` if unset.
    """

    path: str
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Stream the files with the declared schema of ``table_name``."""
        reader = spark.readStream.schema(SCHEMAS[table_name])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        if not Location(spark, self.path).is_file():
            return reader.parquet(self.path)
        # Spark only streams from directories and globs, so match a single file with a glob.
        parent_dir, filename = posixpath.split(self.path)
        return reader.parquet(posixpath.join(parent_dir, f"{{{filename}}}"))


class StreamJob(ABC):
    """Base class for jobs that merge micro-batches into keyed stores under ``folder``.

    On restart, Spark replays the unfinished batch with the same rows and batch ID. Each store
    records its last committed batch ID and skips replays, which gives exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming input DataFrame."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the stores."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result of all batches processed so far."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``, or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.source().writeStream.foreachBatch(self.absorb).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.folder}/progress").start()

    def catch_up(self) -> DataFrame:
        """Process all available files and return the result."""
        self.start().awaitTermination()
        return self.result()

    def store(self, name: str, *key_cols: str) -> KeyedStore:
        """Return the keyed store ``name`` under this job's directory."""
        return KeyedStore(self.spark, f"{self.folder}/{name}", key_cols)


def is_batch_pending(store: KeyedStore, batch_id: int) -> bool:
    """Return whether ``batch_id`` has yet to be committed to ``store``."""
    return store.latest().note.get("batch", -1) < batch_id


def upsert_batch(
    store: KeyedStore,
    batch_id: int,
    updates_df: DataFrame,
    deletes_df: DataFrame | None = None,
) -> None:
    """Apply a batch's upserts and deletes, unless ``batch_id`` is already committed."""
    if is_batch_pending(store, batch_id):
        store.upsert(updates_df, {"batch": batch_id}, deletes_df)


def merge_batch(
    store: KeyedStore,
    batch_id: int,
    df: DataFrame,
    reduce_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Reduce ``df`` and the matching stored rows to one row per key, then upsert the result."""
    merged_df = reduce_fn(df)
    if store.exists():
        incoming_df = checkpoint(merged_df)
        stored_df = store.read_around(incoming_df).join(
            incoming_df, store.key, "left_semi"
        )
        merged_df = reduce_fn(incoming_df.unionByName(stored_df))
    upsert_batch(store, batch_id, merged_df)


def accumulate_batch(store: KeyedStore, batch_id: int, deltas_df: DataFrame) -> None:
    """Add the non-key columns of ``deltas_df`` to the stored totals."""
    sums = [F.sum(name).alias(name) for name in deltas_df.drop(*store.key).columns]
    merge_batch(
        store, batch_id, deltas_df, lambda df: df.groupBy(*store.key).agg(*sums)
    )
