"""Materialize intermediate results so that they survive executor loss.

All data is stored under the shared folder configured by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20
_SPLIT_BYTES = 32 * 2**20


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, setting it as the checkpoint directory if unset.

    Only a local session may omit the setting; it falls back to a temporary folder deleted on exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="reelkin-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, name: str, output_dir: str | None
) -> str:
    """Return the path for output ``name`` under ``output_dir``, or a scratch path if it is unset."""
    return f"{output_dir}/{name}" if output_dir else new_scratch_path(spark, name)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return checkpoint(rows.observe(observation, *metric_cols)), observation.get


def checkpoint_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and count them in the same pass."""
    checkpointed_df, metrics = checkpoint_with_metrics(rows, rows_seen=F.count("*"))
    return checkpointed_df, metrics["rows_seen"]


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if ``path`` already exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_scratch_table(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing a Parquet table to the shared folder.

    This is more expensive to write than a checkpoint, but repeated scans are faster and
    the optimizer gets accurate size statistics.
    """
    return write_table(rows, new_scratch_path(rows.sparkSession, "table"))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and inflated after joins."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def ensure_parallelism(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition an input that has too few file splits to parallelize expensive per-row work."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, *partition_cols)
        if estimated_bytes(rows) < cores * _SPLIT_BYTES
        else rows
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless a limit is already configured.

    By default a batch of wide rows grows to 64 MB, and a worker holds two while it reads the next.
    Plans are evaluated lazily, so the setting stays in effect for the rest of the session.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _BATCH_BYTES)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
