"""Strict CSV parsing, for input whose errors must be reported rather than repaired.

Spark's ``from_csv`` tolerates bad quoting and extra fields, so it can't distinguish valid lines from malformed ones.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    trim,
    when,
)

MALFORMED = "malformed"

# An RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'


@dataclass(frozen=True)
class Field:
    """A CSV field definition. The text must match ``pattern``, cast to ``data_type`` and pass ``check``.

    Otherwise the line is rejected with ``reason``. A field without a reason is optional, and is null if empty.
    """

    name: str
    data_type: str = "string"
    reason: str | None = None
    pattern: str | None = None
    check: Callable[[Column], Column] | None = None

    def convert(self, text: Column) -> Column:
        """Return the typed value, or null if the text is empty or fails validation."""
        has_valid_format = (
            text.rlike(rf"\A(?:{self.pattern})\z") if self.pattern else text != ""
        )
        value = text.try_cast(self.data_type)
        return when(
            has_valid_format & self.check(value) if self.check else has_valid_format,
            value,
        )


def split_record(line: Column, n_fields: int) -> Column:
    """Split a line into fields, keeping quotes. Return null unless it is well formed and has ``n_fields`` fields."""
    is_well_formed = line.rlike(
        rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN})){{{n_fields - 1}}}\z"
    )
    return when(
        is_well_formed,
        regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1),
    )


def unquote(field: Column) -> Column:
    """Remove a field's CSV quoting, then trim leading and trailing spaces."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return trim(when(field.startswith('"'), unescaped).otherwise(field))


def parse_records(df: DataFrame, line_col: str, fields: Sequence[Field]) -> DataFrame:
    """Add a typed column per field, plus ``reason``: the line's first validation error, or null if it is valid."""
    raw_columns = {
        field.name: unquote(col("_fields")[index]) for index, field in enumerate(fields)
    }
    reason = when(col("_fields").isNull(), MALFORMED)
    for field in fields:
        if field.reason:
            reason = reason.when(col(field.name).isNull(), field.reason)
    return (
        df.withColumn("_fields", split_record(col(line_col), len(fields)))
        .withColumns(raw_columns)
        .withColumns({field.name: field.convert(col(field.name)) for field in fields})
        .withColumn("reason", reason)
        .drop("_fields")
    )
