"""Column expressions for strictly parsing the fields of a CSV line.

Spark's CSV reader repairs broken quoting and accepts padded or special numbers. These
expressions do neither, so malformed lines can be rejected instead of silently coerced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = rf"{_INTEGER}(?:\.[0-9]++)?"


def has_valid_quoting(line: Column | str) -> Column:
    """Return true if every quote opens a field, closes it or is escaped by doubling."""
    return F.regexp_like(line, F.lit(_RECORD))


def text_field(line: Column | str, position: int) -> Column:
    """Return the unquoted field at zero-based ``position``, or an empty string if missing."""
    content = _extract_field(line, position, r'(?<=")(?:[^"]++|"")*+|[^",]*+')
    return F.replace(content, F.lit('""'), F.lit('"'))


def integer_field(line: Column | str, position: int) -> Column:
    """Parse a field of optionally signed ASCII digits as a bigint. Return null otherwise."""
    return _extract_field(line, position, _INTEGER).try_cast("bigint")


def decimal_field(line: Column | str, position: int) -> Column:
    """Parse a field in plain decimal notation as a double. Return null otherwise."""
    return _extract_field(line, position, _DECIMAL).try_cast("double")


def _extract_field(line: Column | str, position: int, value_pattern: str) -> Column:
    pattern = rf'\A(?:{_FIELD},){{{position}}}("?+)({value_pattern})\1(?:,|\z)'
    return F.regexp_extract(line, pattern, 2)
