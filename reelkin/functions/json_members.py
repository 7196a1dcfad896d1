"""Strictly typed access to the top-level members of JSON text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelkin.functions.vectors import is_finite

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(text: Column | str, field_names: Sequence[str]) -> Column:
    """Parse ``text`` into a struct of variants, or null unless it is one complete JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the
    text is wrapped in an object for parsing and in an array for a length check. Any trailing
    content fails at least one of the two.
    """
    fields_ddl = ", ".join(f"`{name}`: variant" for name in field_names)
    parsed = F.from_json(
        F.concat(F.lit('{"value":'), text, F.lit("}")),
        f"value struct<{fields_ddl}>, damaged string",
        {**_STANDARD_JSON, "columnNameOfCorruptRecord": "damaged"},
    )
    is_single_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    valid_records = F.filter(F.array(parsed), lambda record: record.damaged.isNull())
    return F.when(is_single_value, F.get(valid_records, 0).value)


def integer_member(member: Column) -> Column:
    """Cast a variant to bigint if it is a 64-bit integer literal. Return null otherwise."""
    return F.when(F.schema_of_variant(member) == "BIGINT", member.try_cast("bigint"))


def float_member(member: Column) -> Column:
    """Cast a variant to float if it is a number within float range. Return null otherwise."""
    value = member.try_cast("double").cast("float")
    is_number = F.schema_of_variant(member).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number & is_finite(value), value)
