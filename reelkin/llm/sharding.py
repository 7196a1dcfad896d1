"""A uniform shuffle into shards of exact sizes. Only SQL functions are used.

This follows Gustedt's "Randomized permutations in a coarse grained parallel environment" (2003).
Under a uniform permutation, the numbers of rows that each input block sends to each shard form a
multivariate hypergeometric matrix. So the matrix is drawn first. Each block then permutes its
own rows and deals them out by its row of the matrix, and each shard permutes what it receives.
No global sort is needed, and no task holds a whole shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkin.functions.slots import hash_slot
from reelkin.llm.frames import let, named, with_row_index, prefix_sums, pack_row_struct
from reelkin.operators.joins import lookup_join
from reelkin.workspace import materialize_scratch_table

# Counts further than this many standard deviations from the mean are below double precision.
_TAIL_WIDTH = 10
_HALVINGS_PER_SHUFFLE = 4


def shuffle_into_shards(
    rows: DataFrame,
    shards: int,
    seed: int = 42,
    key: str = "doc_id",
    block_rows: int = 20_000,
) -> DataFrame:
    """Add a ``shard`` from 0 to ``shards - 1`` and a ``slot`` in it, gapless from 0.

    Shard sizes are at most one apart, the larger ones first, and every arrangement of the rows
    is equally likely. The result depends on the rows, the seed and ``block_rows``, but not on
    partitioning or row order. Every row gets a place of its own, also if it is repeated or its
    ``key`` is null; equal texts are not kept together. An empty input gives an empty result.

    Args:
        rows: Any rows.
        shards: The number of shards.
        seed: Chooses the permutation.
        key: A narrow column that spreads the rows over the input blocks. It may be skewed.
        block_rows: About how many rows are permuted together, before and after the exchange.
    """
    if shards < 1 or block_rows < 1:
        raise ValueError("shards and block_rows must be positive")
    total = rows.count()
    halvings = (max(total - 1, 0) // block_rows).bit_length()
    # A hash skips nulls, so their places are hashed too. Rows that tie could swap on a retry.
    cells = [named(name).cast("string") for name in rows.columns]
    blocked = rows.select(
        pack_row_struct(rows, without=["shard", "slot"]),
        hash_slot(2**halvings, F.lit(seed), named(key)).alias("block"),
        F.xxhash64(F.lit(seed), *cells, *map(F.isnull, cells)).alias("first_draw"),
    )
    blocked, sizes = _rebalance_blocks(blocked, 2**halvings, 2 * block_rows)
    matrix = materialize_scratch_table(
        communication_matrix(sizes, halvings, shards, seed).select(
            "block", prefix_sums(F.col("counts")).alias("ends")
        )
    )

    # A shard is permuted by scattering its rows over buckets and permuting each of those.
    second_draw = F.xxhash64(F.lit(seed), "block", "place")
    destination = (
        _count_at_most(F.col("ends"), F.col("place"), shards).alias("shard"),
        hash_slot(total // (shards * block_rows) + 1, second_draw).alias("bucket"),
        F.struct(second_draw, "block", "place").alias("second_draw"),
    )
    sent = (
        blocked.withColumn(
            "place", _place(Window.partitionBy("block").orderBy("first_draw"))
        )
        .join(matrix, "block")
        .select("row", *destination)
    )
    # Where a row goes depends only on its place, so the matrix alone gives the buckets' sizes.
    every_place = F.explode(F.expr("sequence(0L, element_at(ends, -1) - 1)")).alias(
        "place"
    )
    before = Window.partitionBy("shard").orderBy("bucket")
    bucket_starts = (
        matrix.filter("element_at(ends, -1) > 0")
        .select("*", every_place)
        .groupBy(*destination[:2])
        .count()
        .select(
            "shard",
            "bucket",
            (F.sum("count").over(before) - F.col("count")).alias("start"),
        )
    )
    in_bucket = Window.partitionBy("shard", "bucket").orderBy("second_draw")
    received = sent.withColumn("place", _place(in_bucket)).join(
        bucket_starts, ["shard", "bucket"]
    )
    return received.select(
        "row.*", "shard", (F.col("start") + F.col("place")).alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard. Read in the order of their names, files follow the slots."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def communication_matrix(
    sizes: DataFrame, halvings: int, shards: int, seed: int
) -> DataFrame:
    """Draw ``(block, counts)``: how many rows each of ``2 ** halvings`` blocks sends to each shard.

    ``sizes`` holds the ``count`` of each non-empty ``block``. All blocks together send each shard
    its exact size. They are halved again and again, and the first half's part of what a range
    of blocks sends is drawn without replacement.
    """
    all_blocks = (
        sizes.sparkSession.range(2**halvings).toDF("block").join(sizes, "block", "left")
    )
    in_order = F.sort_array(
        F.collect_list(F.struct("block", F.zeroifnull("count").alias("size")))
    )
    shard_sizes = (
        f"transform(sequence({shards - 1}, 0), later -> (total + later) div {shards})"
    )
    ranges = all_blocks.agg(
        in_order["size"].alias("sizes"), F.zeroifnull(F.sum("count")).alias("total")
    ).selectExpr("0L AS block", "sizes", f"{shard_sizes} AS counts")

    for level in range(1, halvings + 1):
        half = 2 ** (halvings - level)
        salt = F.xxhash64(F.lit(seed), F.lit(level), "block")
        drawn = _multivariate_hypergeometric(
            F.col("counts"), _array_sum(F.slice("sizes", 1, half)), salt
        )
        left_over = "zip_with(counts, drawn, (had, gone) -> had - gone)"
        first_half = f"block, slice(sizes, 1, {half}), drawn"
        second_half = f"block + {half}, slice(sizes, {half + 1}, {half}), {left_over}"
        ranges = ranges.withColumn("drawn", drawn).selectExpr(
            f"stack(2, {first_half}, {second_half}) AS (block, sizes, counts)"
        )
        if level % _HALVINGS_PER_SHUFFLE == 0:
            ranges = ranges.repartition(min(2**level, 4096), "block")
    return ranges.select("block", "counts")


def hypergeometric(
    good: Column, population: Column, draws: Column, salt: Column
) -> Column:
    """The number of good items among ``draws`` taken without replacement, chosen by ``salt``.

    One pass goes over the plausible counts. It gets each probability, up to a common factor, from
    the one before, and keeps a weighted reservoir sample of size one.
    """
    bad = population - good
    mean = good.cast("double") * draws / F.greatest(population, F.lit(1))
    variance = (
        mean
        * bad
        * (population - draws)
        / F.greatest(population - 1.0, F.lit(1.0)) ** 2
    )
    reach = _TAIL_WIDTH * (F.sqrt(variance) + 1)
    lowest = F.greatest(F.lit(0), draws - bad, F.floor(mean - reach))
    highest = F.least(good, draws, F.ceil(mean + reach))

    def state(weight: Column, seen: Column, pick: Column) -> Column:
        return F.struct(weight.alias("weight"), seen.alias("seen"), pick.alias("pick"))

    def consider(so_far: Column, count: Column) -> Column:
        weight = so_far["weight"]
        seen = so_far["seen"] + so_far["weight"]
        uniform = F.shiftrightunsigned(F.xxhash64(salt, count), 11) / 2.0**53
        ratio = (
            (good - count) / (count + 1) * (draws - count) / (bad - draws + count + 1)
        )
        pick = F.when(uniform * seen < weight, count).otherwise(so_far["pick"])
        return state(weight * ratio, seen, pick)

    start = state(F.lit(1.0), F.lit(0.0), lowest)
    return F.aggregate(F.sequence(lowest, highest), start, consider)["pick"]


def _rebalance_blocks(
    blocked: DataFrame, blocks: int, max_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Deal the rows of blocks beyond ``max_rows`` out to all blocks, and count each block's rows.

    No hash parts copies of one row, so the dealt rows are numbered. Which copy gets which number
    changes nothing in the result.
    """
    sizes = materialize_scratch_table(blocked.groupBy("block").count())
    crowded = sizes.filter(F.col("count") > max_rows).select("block")
    if crowded.isEmpty():
        return blocked, sizes
    crowded = materialize_scratch_table(crowded)
    surplus = lookup_join(blocked, crowded, "block", "left_semi")
    dealt = with_row_index(surplus, ["first_draw"]).withColumn(
        "block", F.col("idx") % blocks
    )
    evened = lookup_join(blocked, crowded, "block", "left_anti").unionByName(
        dealt.drop("idx")
    )
    return evened, evened.groupBy("block").count()


def _multivariate_hypergeometric(
    colours: Column, draws: Column, salt: Column
) -> Column:
    """A multivariate hypergeometric draw: how many of each colour are among ``draws`` items."""

    def state(urn: Column, wanted: Column, taken: Column) -> Column:
        return F.struct(urn.alias("urn"), wanted.alias("wanted"), taken.alias("taken"))

    def next_colour(so_far: Column, count: Column) -> Column:
        urn = so_far["urn"]
        wanted = so_far["wanted"]
        taken = so_far["taken"]
        return let(
            hypergeometric(count, urn, wanted, F.xxhash64(salt, F.array_size(taken))),
            lambda drawn: state(
                urn - count, wanted - drawn, F.array_append(taken, drawn)
            ),
        )

    start = state(_array_sum(colours), draws, F.array().cast("array<bigint>"))
    return F.aggregate(colours, start, next_colour)["taken"]


def _array_sum(counts: Column) -> Column:
    return F.aggregate(
        counts, F.lit(0).cast("long"), lambda total, count: total + count
    )


def _place(window: Window) -> Column:
    return F.row_number().over(window).cast("long") - 1


def _count_at_most(ascending: Column, limit: Column, length: int) -> Column:
    """How many elements of an ascending array are at most ``limit``, by binary search."""

    def advance(count: Column, stride: Column) -> Column:
        further = count + stride
        return F.when(F.get(ascending, further - 1) <= limit, further).otherwise(count)

    strides = [2**power for power in reversed(range(length.bit_length()))]
    return F.aggregate(F.lit(strides), F.lit(0), advance)
