"""DataFrame helpers shared by the corpus operators. They run no Python on the executors."""

from __future__ import annotations

import sys
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.operators.indexing import dense_index
from reelkin.operators.joins import SkewAwareLookup
from reelkin.workspace import materialize_scratch_table

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def pack_row_struct(df: DataFrame, without: Collection[str] = ()) -> Column:
    """Pack the input columns into a ``row`` struct to avoid name collisions with temporary columns.

    Select ``row.*`` to unpack them. ``without`` excludes the columns that the output replaces.
    """
    passthrough_cols = [name for name in df.columns if name.lower() not in without]
    return F.struct(*map(named, passthrough_cols)).alias("row")


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table that is unique on ``join_key`` and grows with the corpus.

    Hot keys are salted. The table is broadcast only if it is below Spark's broadcast threshold.
    """
    return SkewAwareLookup(df, join_key).join(lookup_df, how, size=sys.maxsize)


def with_row_index(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a zero-based ``idx`` in the given order, splitting large groups of ties across tasks."""
    materialized_df = materialize_scratch_table(
        df.withColumn("_copy", F.monotonically_increasing_id())
    )
    return dense_index(materialized_df, [*order_by, "_copy"]).drop("_copy")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` uses it inside array lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_sums(values: Column) -> Column:
    """Compute an array's inclusive prefix sums with a doubling scan, as appending is quadratic."""

    def add_shifted(sums: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return F.transform(sums, lambda x, i: x + F.zeroifnull(F.get(sums, i - offset)))

    def scan(array: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.array_size(array) + 1).cast("int"))
        return F.aggregate(steps, array, add_shifted)

    return let(values.cast("array<bigint>"), scan)
