"""Encode and parse the ``<id>-<score>`` entries of a published neighbor list."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ids may contain hyphens and digits, so only a trailing decimal number is parsed as the score.
_SCORE_SUFFIX = r"-(-?[0-9]\.[0-9]+(?:E-[0-9]+)?)\z"


def encode_neighbor(neighbor_id: Column, score: Column) -> Column:
    """Format a neighbor as an entry, such as ``AB-14-0.83``, ``v7k--0.06`` or ``v7k-5.0E-4``."""
    return F.concat(neighbor_id, F.lit("-"), (score + 0.0).cast("string"))


def encode_matches(matches: Column | str) -> Column:
    """Format an array of ``(neighbor_id, score)`` structs as entries, preserving order."""
    return F.transform(
        matches, lambda match: encode_neighbor(match.neighbor_id, match.score)
    )


def entry_target(entry: Column | str) -> Column:
    """Extract the neighbor id from an entry. An entry without a score is returned unchanged."""
    return F.regexp_replace(entry, _SCORE_SUFFIX, "")


def entry_score(entry: Column | str) -> Column:
    """Extract the score from an entry, or return null if it has none."""
    return F.regexp_extract(entry, _SCORE_SUFFIX, 1).try_cast("double")
