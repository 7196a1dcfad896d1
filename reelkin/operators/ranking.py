"""Top-k rows per group, and conversions between ranked rows and ordered arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkin.functions.slots import hash_slot

# Up to this k, Spark also applies the per-group top-k limit before the shuffle.
WINDOW_GROUP_LIMIT_THRESHOLD = 1000


def with_rank(
    df: DataFrame,
    partition_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add ``rank``, the one-based row number within each group."""
    return df.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by)),
    )


def top_per_group(
    df: DataFrame,
    partition_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Keep the top ``k`` rows of each group, with their ``rank``.

    To limit skew, a partial top-k runs first: per input partition, or per salt for a large ``k``.
    """
    if k > WINDOW_GROUP_LIMIT_THRESHOLD:
        salt_count = df.sparkSession.sparkContext.defaultParallelism
        salted = df.withColumn("_salt", hash_slot(salt_count, *df.columns))
        df = (
            with_rank(salted, [*partition_by, "_salt"], order_by)
            .filter(F.col("rank") <= k)
            .drop("_salt")
        )
    return with_rank(df, partition_by, order_by).filter(F.col("rank") <= k)


def rank_neighbors(
    edges: DataFrame, k: int | None = None, by: str = "score", key: str = "id"
) -> DataFrame:
    """Rank edges per ``key`` by descending score, then ``neighbor_id``, keeping the top ``k``."""
    ranked = with_rank(edges, [key], [F.desc(by), "neighbor_id"])
    top_edges = ranked if k is None else ranked.filter(F.col("rank") <= k)
    return top_edges.select(key, "rank", *edges.drop(key).columns)


def greatest_per_key(
    df: DataFrame, key_cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``key_cols``, keeping the row with the greatest ``by`` values (nulls last)."""
    window = Window.partitionBy(*key_cols).orderBy(
        *[F.desc_nulls_last(name) for name in by]
    )
    ranked = df.withColumn("_place", F.row_number().over(window))
    return ranked.filter("_place = 1").drop("_place")


def collect_in_rank_order(value: Column) -> Column:
    """Collect a group already limited to its top rows into an array ordered by ``rank``."""
    return F.sort_array(F.collect_list(F.struct("rank", value.alias("value")))).value


def explode_ranked(df: DataFrame, column: str = "matches") -> DataFrame:
    """Explode an ordered array of structs into one row per element, with a one-based ``rank``."""
    other_cols = [name for name in df.columns if name != column]
    exploded = df.select(*other_cols, F.posexplode(column).alias("_place", "_element"))
    return exploded.select(
        *other_cols, (F.col("_place") + 1).alias("rank"), "_element.*"
    )
