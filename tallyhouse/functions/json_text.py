"""Strict parsing of JSON text that may be malformed, contain duplicate keys or have fields of the wrong type."""

from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    when,
    xxhash64,
)

# Spark accepts these non-standard JSON extensions by default.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_NON_STRING_PREFIX = r"\A(?:[-0-9\[{]|true\z|false\z)"


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON object. Never returns null.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the text is parsed
    as the first element of an array whose second element must be a sentinel that the text can't have supplied.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',{"_end":"'), sentinel, lit('"}]'))
    parsed_sentinels = from_json(
        wrapped, "array<struct<_end: string>>", _STRICT_JSON_OPTIONS
    ).getField("_end")
    return coalesce(
        text.rlike(r"\A[ \t\r\n]*+\{") & (get(parsed_sentinels, 1) == sentinel),
        lit(False),
    )


def parse_json_fields(text: Column, schema: str) -> Column:
    """Parse the fields in ``schema`` from a well-formed JSON object. Fields with a type mismatch are null.

    String fields are the exception: Spark returns the text of any JSON value for them.
    Use ``get_string_field`` to accept only actual JSON strings.
    """
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def get_string_field(text: Column, parsed: Column, *path: str) -> Column:
    """Return the field at ``path`` in ``parsed`` if it was a JSON string, otherwise null.

    ``parsed`` is the result of ``parse_json_fields`` on ``text``. Only when the value's type is ambiguous is the
    text parsed again, with all string values blanked.
    """
    blanked_text = regexp_replace(
        text, rf'("{_STRING_CONTENT}"\s*+:)|("){_STRING_CONTENT}(")', "$1$2$3"
    )
    schema = reduce(
        lambda inner, name: f"struct<`{name}`: {inner}>", reversed(path), "string"
    )
    value, blanked_value = (
        reduce(getitem, path, root)
        for root in (parsed, parse_json_fields(blanked_text, schema))
    )
    return when(~value.rlike(_NON_STRING_PREFIX), value).when(
        blanked_value == "", value
    )
