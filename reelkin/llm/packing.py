"""Pack document pieces into as few training sequences as possible, without splitting them.

Pieces are hash-partitioned into groups of bounded size, so each group reflects the corpus's length
distribution. Each group is packed with best-fit decreasing and refined by local search: two
underfull bins move a piece, or swap one for one or two for one, whenever that shifts tokens to
the fuller bin. Each step increases the sum of squared bin loads and drains the emptiest bins.
Bins that remain underfull are repartitioned into fewer groups for another pass.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate, combinations_with_replacement

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.slots import hash_slot
from reelkin.llm.frames import pack_row_struct
from reelkin.workspace import materialize_scratch_table

_TASKS_PER_CORE = 8
_PLACEMENT_COLUMNS = ("number", "length", "sequence_id", "offset", "room")


def pack(pieces: DataFrame, capacity: int, group_pieces: int = 16_000) -> DataFrame:
    """Assign each row a ``sequence_id`` and a contiguous ``offset`` based on its ``length``.

    Every row is placed exactly once, including duplicates, and an empty input gives an empty
    result. A length that is null or outside 1 to ``capacity`` raises an error. Each task packs
    about ``group_pieces`` pieces at a time.
    """
    length = F.col("length")
    validated_length = F.when(length.between(1, capacity), length).otherwise(
        F.raise_error(F.format_string(f"length %s is not from 1 to {capacity}", length))
    )
    # Materialize to keep the generated IDs stable and avoid tokenizing twice.
    indexed_pieces = materialize_scratch_table(
        pieces.select(
            pack_row_struct(pieces, without=["sequence_id", "offset"]),
            F.monotonically_increasing_id().alias("number"),
            validated_length.alias("length"),
        )
    )
    short_pieces = indexed_pieces.filter(length < capacity).select("number", "length")
    placements = _pack_in_passes(short_pieces, capacity, group_pieces)
    return indexed_pieces.join(placements, "number", "left").select(
        "row.*",
        F.coalesce("sequence_id", "number").alias("sequence_id"),
        F.zeroifnull("offset").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts, F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            concatenated_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign each length, in descending order, to the fullest bin that can hold it."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        best_fit = bisect_left(open_bins, (length, 0))
        free_space, bin_idx = (
            open_bins.pop(best_fit)
            if best_fit < len(open_bins)
            else (capacity, len(bins))
        )
        if bin_idx == len(bins):
            bins.append([])
        bins[bin_idx].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_idx))
    return bins


def refine_packing(packing: Sequence[Sequence[int]], capacity: int) -> list[list[int]]:
    """Swap pieces between underfull bins until no swap helps or no more bins can be emptied."""
    bins = [_Bin(list(lengths), capacity) for lengths in packing]
    improved = True
    while improved and sum(bin_.room for bin_ in bins) >= capacity:
        underfull = sorted(
            (bin_ for bin_ in bins if bin_.room), key=lambda bin_: bin_.room
        )
        improved = False
        for idx in _find_swap_candidates(underfull):
            receiver = underfull[idx]
            for donor in underfull[:idx:-1]:
                while receiver.take_from(donor):
                    improved = True
                if not receiver.room:
                    break
        bins = [bin_ for bin_ in bins if bin_.lengths]
    return [bin_.lengths for bin_ in bins]


def _find_swap_candidates(bins_by_load_desc: Sequence[_Bin]) -> list[int]:
    """Find, in one pass, the indices of bins that can gain from a swap with an emptier bin."""
    indices, singles, doubles = [], 0, 0
    for idx, bin_ in reversed(list(enumerate(bins_by_load_desc))):
        if bin_.wants(singles, doubles):
            indices.append(idx)
        singles = singles | bin_.singles
        doubles = doubles | bin_.doubles
    return indices[::-1]


class _Bin:
    """The piece lengths in one sequence, with bitsets for fast swap feasibility checks.

    Bit ``s`` of ``singles`` or ``doubles`` is set if the bin can donate ``s`` tokens as one or
    two pieces, respectively. Bit ``s`` of ``_takes_single`` or ``_takes_double`` is set if
    receiving ``s`` tokens in exchange for some of its pieces raises its load within capacity.
    """

    def __init__(self, lengths: list[int], capacity: int) -> None:
        self.lengths = lengths
        self._capacity = capacity
        self._trade((), ())

    def wants(self, singles: int, doubles: int) -> bool:
        """Return whether any token total in the given bitsets allows an improving swap."""
        return bool(self._takes_single & singles or self._takes_double & doubles)

    def take_from(self, donor: _Bin) -> bool:
        """Apply the swap with an emptier ``donor`` that gains the most tokens, if one exists."""
        if donor.room < self.room or not self.wants(donor.singles, donor.doubles):
            return False
        _, outgoing, incoming = max(self._swaps(donor))
        self._trade(outgoing, incoming)
        donor._trade(incoming, outgoing)
        return True

    def _swaps(
        self, donor: _Bin
    ) -> Iterator[tuple[int, tuple[int, ...], tuple[int, ...]]]:
        """Yield the best ``(gain, outgoing, incoming)`` swap for each choice of outgoing pieces."""
        for total, outgoing in [(0, ()), *self._offers.items()]:
            donor_totals = donor.singles | (donor.doubles if len(outgoing) == 1 else 0)
            gain = (donor_totals >> (total + 1) & ((1 << self.room) - 1)).bit_length()
            if gain:
                yield gain, outgoing, donor._offers[total + gain]

    def _trade(self, outgoing: Sequence[int], incoming: Sequence[int]) -> None:
        for length in outgoing:
            self.lengths.remove(length)
        self.lengths.extend(incoming)
        self.room = self._capacity - sum(self.lengths)
        distinct_lengths = sorted(set(self.lengths)) if self.room else []
        pairs_by_total = {
            a + b: (a, b)
            for a, b in combinations_with_replacement(distinct_lengths, 2)
            if a != b or self.lengths.count(a) > 1
        }
        self._offers = pairs_by_total | {
            length: (length,) for length in distinct_lengths
        }
        self.singles = sum(1 << length for length in distinct_lengths)
        self.doubles = sum(1 << total for total in pairs_by_total)
        self._takes_double = _reachable_totals(self.singles, self.room)
        self._takes_single = _reachable_totals(
            1 | self.singles | self.doubles, self.room
        )


def _reachable_totals(totals: int, free_space: int) -> int:
    """Return the bitset of every value in ``totals`` plus 1 through ``free_space``."""
    reachable = totals << 1 if free_space else 0
    covered = 1
    while covered < free_space:
        step = min(covered, free_space - covered)
        reachable = reachable | reachable << step
        covered = covered + step
    return reachable


def _pack_in_passes(
    short_pieces: DataFrame, capacity: int, group_pieces: int
) -> DataFrame:
    """Return ``(number, sequence_id, offset)`` for pieces shorter than ``capacity``.

    Underfull bins are repacked as long as they fit into half as many groups as before, so all
    later passes combined process no more pieces than the first.
    """

    def pack_group(group: pa.Table) -> pa.Table:
        return _place(group.sort_by("number"), capacity)

    max_tasks = (
        _TASKS_PER_CORE * short_pieces.sparkSession.sparkContext.defaultParallelism
    )
    pending = short_pieces.withColumn("sequence_id", F.lit(None).cast("long"))
    num_groups = pending.count() // group_pieces + 1
    finalized = []
    while True:
        group_id = hash_slot(
            num_groups, F.lit(len(finalized)), F.coalesce("sequence_id", "number")
        )
        placements = materialize_scratch_table(
            pending.withColumn("group", group_id.cast("int"))
            .repartitionById(min(num_groups, max_tasks), "group")
            .groupBy("group")
            .applyInArrow(
                pack_group, ", ".join(f"{name} bigint" for name in _PLACEMENT_COLUMNS)
            )
        )
        pending = placements.filter("room > 0").select(
            "number", "length", "sequence_id"
        )
        prev_num_groups = num_groups
        num_groups = pending.count() // group_pieces + 1
        if 2 * num_groups > prev_num_groups:
            return reduce(DataFrame.union, finalized, placements).drop("length", "room")
        finalized.append(placements.filter("room = 0"))


def _place(group: pa.Table, capacity: int) -> pa.Table:
    """Pack a group's unassigned pieces with best-fit decreasing, then refine its bins.

    Each sequence uses the ``number`` of its first piece as its ID.
    """
    ids_by_length = defaultdict(list)
    bins = defaultdict(list)
    for piece in group.to_pylist():
        ids_by_length[piece["length"]].append(piece["number"])
        bins[piece["sequence_id"]].append(piece["length"])
    new_bins = best_fit_decreasing(bins.pop(None, []), capacity)
    placements = {name: [] for name in _PLACEMENT_COLUMNS}
    for lengths in refine_packing([*new_bins, *bins.values()], capacity):
        piece_ids = [ids_by_length[length].pop() for length in lengths]
        placements["number"] += piece_ids
        placements["length"] += lengths
        placements["sequence_id"] += piece_ids[:1] * len(piece_ids)
        placements["offset"] += accumulate(lengths[:-1], initial=0)
        placements["room"] += [capacity - sum(lengths)] * len(piece_ids)
    return pa.table(placements)
