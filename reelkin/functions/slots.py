"""Column expressions that distribute rows across numbered buckets (slots)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_slot(num_slots: Column | int, *cols: Column | str) -> Column:
    """Hash ``cols`` to a slot from 0 to ``num_slots - 1``, deterministic across task retries."""
    return F.pmod(F.xxhash64(*cols), F.lit(num_slots))


def explode_slots(num_slots: Column | int) -> Column:
    """Replicate a row once per slot from 0 to ``num_slots - 1``."""
    return F.explode(F.sequence(F.lit(0), F.lit(num_slots) - 1))


def slot_value(values: Iterable[int], slot: Column) -> Column:
    """Look up ``values[slot]`` in a list that has one integer per slot."""
    array_literal = F.expr(f"array({', '.join(f'{value}L' for value in values)})")
    return F.get(array_literal, slot.cast("int"))
