"""Column expressions for text spans, given as code point offsets with an exclusive end."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelkin.llm.frames import let, prefix_sums

SPANS_TYPE = "array<struct<start: bigint, end: bigint, kind: string>>"
_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost, non-overlapping matches of a pattern as ``(start, end, value)`` structs.

    Spark only reports the offset of the first match, so offsets are derived from the lengths of
    the matches and of the gaps between them, found by splitting the text on the pattern.
    """

    def build_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.array_size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        return F.zip_with(matches, prefix_sums(lengths), build_span)

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def extract_excerpts(text: Column, spans: Column, margin: int = 0) -> Column:
    """Return the text of each span, with up to ``margin`` code points of context on either side."""

    def extract(utf32: Column, span: Column) -> Column:
        start = F.greatest(span["start"] - margin, F.lit(0))
        excerpt_bytes = F.substring(
            utf32, 4 * start + 1, 4 * (span["end"] + margin - start)
        )
        return F.decode(
            F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), excerpt_bytes), "UTF-32"
        )

    encoded = F.encode(text, "UTF-32")
    return let(
        encoded, lambda utf32: F.transform(spans, lambda span: extract(utf32, span))
    )


def placeholder(span: Column) -> Column:
    """Format a span's kind as an uppercase ``[KIND]`` placeholder."""
    return F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))


def redact(
    text: Column, spans: Column, replacement: Callable[[Column], Column] = placeholder
) -> Column:
    """Replace the given spans, which must be sorted by start, in a text.

    Overlapping spans are merged and use the first span's replacement.
    """

    def replace_spans(context: Column) -> Column:
        def extract_gap(index: Column, stop: Column) -> Column:
            # Starts and ends are each sorted, so a gap can only begin at the previous end.
            start = F.zeroifnull(F.get(context["ends"], index - 1))
            gap_bytes = F.substring(context["wide"], 4 * start + 1, 4 * (stop - start))
            gap = F.decode(F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), gap_bytes), "UTF-32")
            return F.when(start <= stop, gap)

        parts = F.transform(
            spans,
            lambda span, index: F.concat(
                extract_gap(index, span["start"]), replacement(span)
            ),
        )
        return F.concat(
            F.array_join(parts, ""), extract_gap(F.array_size(spans), F.length(text))
        )

    # Each UTF-8 substring scans from the start of the text; fixed-width UTF-32 allows random access.
    context = F.struct(
        F.encode(text, "UTF-32").alias("wide"), F.sort_array(spans["end"]).alias("ends")
    )
    return F.when(F.array_size(spans) > 0, let(context, replace_spans)).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")
