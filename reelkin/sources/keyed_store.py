"""A versioned, merge-on-read table that supports upserts by key.

Plain files cannot be updated while they are being read, so every write adds a layer (a directory
of changed rows) and then commits a small manifest listing the new version's layers. Readers use
the latest manifest, so incomplete writes are never visible. Write cost is proportional to the
changed rows. The store assumes a single writer and never deletes files.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelkin.operators.joins import broadcast_if_small
from reelkin.operators.ranking import greatest_per_key
from reelkin.sources.files import Location
from reelkin.workspace import checkpoint_with_metrics

MAX_LAYERS = 32
MAX_POINT_LOOKUPS = 1000
# Spark pushes IN lists up to this size down to Parquet as individual equality predicates.
_VALUES_PER_LIST = 10
_HASH_ENTRY_BYTES = 32

_LayerFilter = Callable[[DataFrame], DataFrame]


@dataclasses.dataclass(frozen=True)
class Version:
    """A version's manifest, with its layers (oldest first) and commit metadata (``note``)."""

    number: int
    layers: list[str]
    schema: dict[str, Any]
    note: dict[str, Any]


_NOTHING = Version(0, [], StructType().jsonValue(), {})


def _all_rows(layer: DataFrame) -> DataFrame:
    return layer


class KeyedStore:
    """A versioned table at ``path`` whose primary key is the ``key`` columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = ("id",),
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.key = list(key)
        self._root = Location(spark, path)
        self._storage = {**(options or {}), "format": file_format}
        self._seen = _NOTHING

    def latest(self) -> Version:
        """Return the latest version, or version 0 if the store does not exist."""
        number, stride = self._seen.number, 1
        while stride:
            found = self._version_file(number + stride).exists()
            number, stride = (
                (number + stride, stride * 2) if found else (number, stride // 2)
            )
        if number != self._seen.number:
            self._seen = self._load(number)
        return self._seen

    def exists(self) -> bool:
        """Whether anything has been published."""
        return self.latest().number > 0

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of ``version`` (default: latest), unaffected by later writes."""
        return self._live_rows(
            self.latest() if version is None else self._load(version)
        )

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Return a superset of the stored rows matching the keys in ``rows``, for use in a join.

        Files are sorted by key, so Parquet reads only the pages containing the requested values of
        the leading key column. Above ``MAX_POINT_LOOKUPS`` values, this falls back to a range scan
        and a semi join that drops non-matching rows before the layers are merged. The join runs in
        the scan stage unless the values are too large to broadcast.
        """
        leading_key = F.col(self.key[0])
        keys_df = rows.select(leading_key.alias("_wanted")).distinct()
        key_values = keys_df.limit(MAX_POINT_LOOKUPS + 1).toArrow()[0]
        if len(key_values) <= MAX_POINT_LOOKUPS:
            return self.read().filter(
                _pushdown_isin(leading_key, key_values.to_pylist())
            )

        size_bytes = F.expr(f"sum(octet_length(string(_wanted)) + {_HASH_ENTRY_BYTES})")
        keys_df, metrics = checkpoint_with_metrics(keys_df, size=size_bytes)
        lookup_df = broadcast_if_small(keys_df, metrics["size"])
        (bounds,) = (
            keys_df.agg(F.min("_wanted"), F.max("_wanted")).toArrow().to_pylist()
        )

        def filter_by_keys(layer: DataFrame) -> DataFrame:
            in_range_df = layer.filter(leading_key.between(*bounds.values()))
            return in_range_df.join(
                lookup_df, leading_key == F.col("_wanted"), "left_semi"
            )

        return self._live_rows(self.latest(), filter_by_keys)

    def count(self) -> int:
        """Return the row count, or 0 if the store does not exist."""
        return self.read().count() if self.exists() else 0

    def notes(self, schema: str) -> DataFrame:
        """Read the commit metadata of every version using ``schema``."""
        if not self.exists():
            return self.spark.createDataFrame([], schema)
        json_schema = StructType().add("note", StructType.fromDDL(schema))
        return (
            self.spark.read.schema(json_schema)
            .json((self._root / "versions").path)
            .select("note.*")
        )

    def upsert(
        self,
        rows: DataFrame,
        note: Mapping[str, Any] | None = None,
        delete: DataFrame | None = None,
    ) -> int:
        """Upsert ``rows``, which must be unique by key, and commit a new version.

        Keys in ``delete`` are removed in the same commit. The store is created if it does not
        exist, and new columns are added to its schema. Returns the number of upserted rows.
        """
        previous = self.latest()
        schema = _merge_schemas(previous.schema, rows.schema)
        version = F.lit(previous.number + 1)
        changes_df = self._stamped(rows, version)
        if delete is not None:
            tombstones = self._stamped(delete.select(*self.key), version, deleted=True)
            changes_df = changes_df.unionByName(tombstones, allowMissingColumns=True)
        metrics = Observation()
        layer = self._write(
            changes_df.observe(metrics, F.expr("count_if(NOT _deleted) AS rows"))
        )
        self._commit(previous, layer, schema, note or {})
        return metrics.get["rows"]

    def replace(self, rows: DataFrame, note: Mapping[str, Any] | None = None) -> None:
        """Commit a new version containing only ``rows``, which must be unique by key."""
        empty = dataclasses.replace(_NOTHING, number=self.latest().number)
        layer = self._write(self._stamped(rows, F.lit(empty.number + 1)))
        self._commit(
            empty, layer, _merge_schemas(empty.schema, rows.schema), note or {}
        )

    def upsert_in_steps(
        self, rows: DataFrame, notes: Sequence[Mapping[str, Any]]
    ) -> None:
        """Upsert ``rows``, committing one version per entry in ``notes``, in order.

        The ``step`` column is each row's index into ``notes``, and every step must have rows.
        All steps are written by a single Spark job.
        """
        previous = self.latest()
        schema = _merge_schemas(previous.schema, rows.drop("step").schema)
        changes_df = self._stamped(rows, F.col("step") + previous.number + 1)
        data_dir = self._write(changes_df.hint("rebalance", "step"), "step")
        for step, note in enumerate(notes):
            previous = self._commit(previous, f"{data_dir}/step={step}", schema, note)

    def unused_folders(self) -> list[str]:
        """List directories not referenced by the latest version, for a retention job to delete."""
        referenced = {layer.split("/")[1] for layer in self.latest().layers}
        data_dir = self._root / "data"
        return [
            (data_dir / name).path
            for name in data_dir.names()
            if name not in referenced
        ]

    def _version_file(self, number: int) -> Location:
        return self._root / f"versions/{number:010d}.json"

    def _load(self, number: int) -> Version:
        return Version(**json.loads(self._version_file(number).read_text()))

    def _stamped(
        self, rows: DataFrame, version: Column, deleted: bool = False
    ) -> DataFrame:
        key_cols = {
            name: F.coalesce(name, F.raise_error(f"key {name} is null"))
            for name in self.key
        }
        metadata_cols = {"_version": version.cast("bigint"), "_deleted": F.lit(deleted)}
        return rows.withColumns(key_cols | metadata_cols)

    def _write(self, rows: DataFrame, *partition_by: str) -> str:
        layer = f"data/{uuid.uuid4().hex}"
        writer = rows.sortWithinPartitions(*partition_by, *self.key).write
        writer.save(
            f"{self._root.path}/{layer}",
            partitionBy=partition_by or None,
            **self._storage,
        )
        return layer

    def _commit(
        self,
        previous: Version,
        layer: str,
        schema: dict[str, Any],
        note: Mapping[str, Any],
    ) -> Version:
        layers = self._compacted([*previous.layers, layer], schema)
        version = Version(previous.number + 1, layers, schema, dict(note))
        self._version_file(version.number).write_text(
            json.dumps(dataclasses.asdict(version))
        )
        self._seen = version
        return version

    def _compacted(self, layers: list[str], schema: dict[str, Any]) -> list[str]:
        """Compact deltas past ``MAX_LAYERS``, including the base once they reach half its size."""
        if len(layers) <= MAX_LAYERS:
            return layers
        base_size, *delta_sizes = [(self._root / layer).size() for layer in layers]
        if 2 * sum(delta_sizes) < base_size:
            retained_layers = layers[:1]
            merged_df = self._merged(layers[1:], schema)
        else:
            retained_layers = []
            merged_df = self._merged(layers, schema).filter("NOT _deleted")
        return [*retained_layers, self._write(merged_df.repartitionByRange(*self.key))]

    def _live_rows(
        self, version: Version, layer_filter: _LayerFilter = _all_rows
    ) -> DataFrame:
        if not version.layers:
            raise FileNotFoundError(f"nothing has been published to {self._root.path}")
        merged_df = self._merged(version.layers, version.schema, layer_filter)
        return merged_df.filter("NOT _deleted").drop("_version", "_deleted")

    def _merged(
        self,
        layers: Sequence[str],
        schema: dict[str, Any],
        layer_filter: _LayerFilter = _all_rows,
    ) -> DataFrame:
        """Return the latest row per key. The base layer, usually the largest, is only filtered."""
        file_schema = (
            StructType.fromJson(schema)
            .add("_version", "long")
            .add("_deleted", "boolean")
        )
        base_path, *delta_paths = [f"{self._root.path}/{layer}" for layer in layers]
        base = layer_filter(
            self.spark.read.load(base_path, schema=file_schema, **self._storage)
        )
        if not delta_paths:
            return base
        deltas = layer_filter(
            self.spark.read.load(delta_paths, schema=file_schema, **self._storage)
        )
        latest = (
            greatest_per_key(deltas, self.key, ["_version"])
            if len(delta_paths) > 1
            else deltas
        )
        return latest.unionByName(base.join(deltas, self.key, "left_anti"))


def _pushdown_isin(column: Column, values: Sequence[Any]) -> Column:
    """Build an ``isin`` predicate from short IN lists so Parquet can skip non-matching pages."""
    if len(values) <= _VALUES_PER_LIST:
        return column.isin(values)
    middle = len(values) // 2
    return _pushdown_isin(column, values[:middle]) | _pushdown_isin(
        column, values[middle:]
    )


def _merge_schemas(
    stored_schema: dict[str, Any], incoming_schema: StructType
) -> dict[str, Any]:
    """Return the stored schema with new columns appended. Type changes raise ``ValueError``."""
    schema = StructType.fromJson(stored_schema)
    for field in incoming_schema:
        if field.name not in schema.names:
            schema.add(field.name, field.dataType)
        expected = schema[field.name].dataType.simpleString()
        actual = field.dataType.simpleString()
        if expected != actual:
            raise ValueError(
                f"column {field.name} is {actual}, but the store holds {expected}"
            )
    return schema.jsonValue()
