"""Search inputs: vector DataFrames with size metadata, and task size limits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.workspace import checkpoint_with_metrics


@dataclass(frozen=True)
class VectorSet:
    """Checkpointed rows with a unique ``id`` and finite ``features`` of a fixed dimension."""

    rows: DataFrame
    count: int
    width: int

    @classmethod
    def of(cls, df: DataFrame) -> VectorSet:
        """Checkpoint ``df`` and record its shape. Raise on null, empty or mixed-length vectors."""
        length = F.coalesce(F.array_size("features"), F.lit(0))
        checkpointed, metrics = checkpoint_with_metrics(
            df, count=F.count("*"), shortest=F.min(length), longest=F.max(length)
        )
        if metrics["count"] and not 0 < metrics["shortest"] == metrics["longest"]:
            raise ValueError(
                f"vectors need one positive length, found {metrics['shortest']} to {metrics['longest']}"
            )
        return cls(checkpointed, metrics["count"], metrics["longest"] or 0)

    def union(self, other: VectorSet) -> VectorSet:
        """Return the union with ``other``. The two sets must have disjoint ids."""
        df = self.rows.unionByName(other.rows)
        return VectorSet(df, self.count + other.count, self.common_width(other))

    def common_width(self, other: VectorSet) -> int:
        """Return the vector dimension of both sets, raising ``ValueError`` on a mismatch."""
        if self.count and other.count and self.width != other.width:
            raise ValueError(f"vector lengths differ: {self.width} and {other.width}")
        return max(self.width, other.width)

    @property
    def id_type(self) -> str:
        """The SQL type of the ``id`` column."""
        return self.rows.schema["id"].dataType.simpleString()

    @property
    def vector_bytes(self) -> int:
        """The size of one vector in bytes."""
        is_float32 = (
            self.rows.schema["features"].dataType.simpleString() == "array<float>"
        )
        return self.width * (4 if is_float32 else 8)


@dataclass(frozen=True)
class Sizing:
    """Settings for partitioning a search into tasks. They never affect exact search results.

    Attributes:
        tile_values: Maximum number of vector elements on either side of a tile.
        direct_work: Multiplication count up to which brute force is faster than building cells.
        untrimmed_pairs: Pair count above which excess duplicate vectors are dropped first.
        parallelism: Target number of concurrent tasks. Defaults to all cores of the cluster.
        held_bytes: Maximum bytes of vectors a task keeps in memory while streaming the other side.
    """

    tile_values: int = 2**25
    direct_work: int = 2 * 10**11
    untrimmed_pairs: int = 2 * 10**8
    parallelism: int | None = None
    held_bytes: int = 2**27

    def tile_rows(self, dim: int) -> int:
        """Return the rows per tile side, allowing for id and metadata overhead on short vectors."""
        return max(1, self.tile_values // max(dim, 128))

    def held_rows(self, dim: int, vector_bytes: int) -> int:
        """Return the row limit for the in-memory side of a tile."""
        return max(1, min(self.tile_rows(dim), self.held_bytes // max(1, vector_bytes)))

    def tasks(self, spark: SparkSession) -> int:
        """Return the number of tasks that can run concurrently."""
        return self.parallelism or spark.sparkContext.defaultParallelism


DEFAULT_SIZING = Sizing()
