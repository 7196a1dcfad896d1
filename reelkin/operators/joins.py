"""Many-to-one joins that handle key skew with broadcasting and salting."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.slots import explode_slots, hash_slot
from reelkin.workspace import checkpoint, estimated_bytes

BROADCAST_BYTES = 32 * 2**20
UNSALTED_BYTES = 64 * 2**20
ROWS_PER_SALT = 1_000_000
# Caps the size of the hot key broadcast. Keys beyond the cap are joined unsalted, and each
# accounts for less than 1/100,000 of the rows.
MAX_SALTED_KEYS = 100_000
_UNHASHABLE = re.compile(r"\b(map<|variant\b)")


def broadcast_if_small(df: DataFrame, size: int) -> DataFrame:
    """Add a broadcast hint if the measured ``size`` in bytes is within the broadcast threshold."""
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


class SkewAwareLookup:
    """Joins ``facts`` to lookup tables that have one row per ``key``.

    A lookup table is broadcast only if it is small enough. Otherwise, for a large fact table,
    hot keys are salted and their lookup rows are replicated for each salt. Hot keys are counted
    once and reused across joins. An inner join may also match about ``fan_out`` rows per key,
    in which case proportionally more salts are used.

    In iterative jobs, use this as a context manager. A large fact table is then shuffled once and
    persisted with that partitioning until exit, so each join shuffles only its lookup table.
    """

    def __init__(self, facts: DataFrame, key: str, fan_out: int = 1) -> None:
        self._facts = facts
        self._key = key
        self._fan_out = fan_out
        self._keep_layout = False
        self._layout: DataFrame | None = None

    def __enter__(self) -> SkewAwareLookup:
        self._keep_layout = True
        return self

    def __exit__(self, *_: object) -> None:
        if self._layout is not None:
            self._layout.unpersist()
        self._keep_layout, self._layout = False, None

    def join(
        self,
        lookup: DataFrame,
        how: str = "inner",
        size: int | None = None,
        onto: DataFrame | None = None,
    ) -> DataFrame:
        """Join the fact table to ``lookup``.

        Args:
            lookup: The lookup table.
            how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
            size: Lookup table size in bytes, for when a row count gives a better estimate than
                the optimizer does.
            onto: The result of earlier lookups, to join instead of the original fact table.
        """
        facts = self._facts if onto is None else onto
        if (estimated_bytes(lookup) if size is None else size) <= BROADCAST_BYTES:
            return facts.join(F.broadcast(lookup), self._key, how)
        if estimated_bytes(self._facts) * self._fan_out <= UNSALTED_BYTES:
            return facts.join(lookup, self._key, how)
        salted = (
            self._laid_out()
            if self._keep_layout and onto is None
            else self._salted(facts)
        )
        replicated = self._with_salts(lookup).withColumn(
            "_salt", explode_slots(F.col("_salts"))
        )
        return salted.join(replicated.drop("_salts"), [self._key, "_salt"], how).drop(
            "_salt"
        )

    def _salted(self, facts: DataFrame) -> DataFrame:
        hashable_cols = [
            name for name, dtype in self._facts.dtypes if not _UNHASHABLE.search(dtype)
        ]
        # Include the partition id so that duplicate rows are also spread across salts.
        salt = hash_slot(F.col("_salts"), F.spark_partition_id(), *hashable_cols)
        return self._with_salts(facts).withColumn("_salt", salt).drop("_salts")

    def _laid_out(self) -> DataFrame:
        if self._layout is None:
            join_keys = self._key, "_salt"
            partitioned = (
                self._salted(self._facts)
                .repartition(*join_keys)
                .sortWithinPartitions(*join_keys)
            )
            self._layout = partitioned.persist()
        return self._layout

    @cached_property
    def _hot_keys(self) -> DataFrame:
        return checkpoint(
            self._facts.groupBy(F.col(self._key).alias("_hot_key"))
            .agg(F.ceil(F.count("*") * self._fan_out / ROWS_PER_SALT).alias("_salts"))
            .filter("_salts > 1")
            .orderBy(F.desc("_salts"), "_hot_key")
            .limit(MAX_SALTED_KEYS)
        )

    def _with_salts(self, rows: DataFrame) -> DataFrame:
        join_condition = F.col(self._key).eqNullSafe(F.col("_hot_key"))
        joined = rows.join(F.broadcast(self._hot_keys), join_condition, "left")
        return joined.drop("_hot_key").fillna({"_salts": 1})


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    costly: bool = False,
) -> DataFrame:
    """Join possibly skewed ``facts`` to a ``lookup`` table with one row per key.

    Set ``costly`` to checkpoint ``facts`` instead of recomputing it to count hot keys.
    See :class:`SkewAwareLookup`.
    """
    size = estimated_bytes(lookup)
    if costly and size > BROADCAST_BYTES:
        facts = checkpoint(facts)
    return SkewAwareLookup(facts, key).join(lookup, how, size)


def lookup_join_all(
    facts: DataFrame, lookups: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to several lookup tables. ``lookups`` maps each join key to its table."""
    joined = facts
    for key, lookup in lookups.items():
        joined = SkewAwareLookup(facts, key).join(lookup, how, onto=joined)
    return joined
