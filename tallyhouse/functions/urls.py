"""URL query string parsing that is as lenient as a browser's."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    instr,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    url_decode,
    when,
)


def extract_query(url: Column) -> Column:
    """Return the query string (after the first '?' and before any '#'), or the empty string if there is none."""
    return regexp_extract(url, r"\A[^?#]*+\?([^#]*+)", 1)


def split_query_params(query: Column) -> Column:
    """Split a query string on '&' into its non-empty parameters, without decoding them."""
    return array_remove(split(query, "&"), "")


def param_name(param: Column) -> Column:
    """Return the decoded text before the first '='."""
    return decode_component(substring_index(param, "=", 1))


def param_value(param: Column) -> Column:
    """Return the decoded text after the first '=', or null if there is no '='."""
    equals_pos = instr(param, "=")
    return when(equals_pos > 0, decode_component(substr(param, equals_pos + 1)))


def get_query_param(url: Column, name: str) -> Column:
    """Return the first non-empty value of parameter ``name``, decoded, or null. Names are matched without decoding."""
    encoded = regexp_extract(extract_query(url), rf"(?:\A|&)\Q{name}\E=([^&]++)", 1)
    return when(encoded != "", decode_component(encoded))


def decode_component(encoded: Column) -> Column:
    """Decode '+' and percent escapes once. A stray '%' is preserved, and invalid UTF-8 becomes U+FFFD."""
    sanitized = regexp_replace(encoded, r"%(?![0-9A-Fa-f]{2})", "%25")
    # Java replaces an encoded surrogate with a single U+FFFD, whereas Unicode specifies one per byte. Replacing
    # the lead byte leaves invalid continuation bytes, which Java then replaces individually.
    sanitized = regexp_replace(sanitized, r"(?i)%ED(?=%[AB])", "%EF%BF%BD")
    return when(encoded.contains("%"), url_decode(sanitized)).otherwise(
        replace(encoded, lit("+"), lit(" "))
    )
