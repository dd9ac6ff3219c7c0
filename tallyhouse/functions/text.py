"""Free-text cleaning. Whitespace means the six ASCII whitespace characters and excludes the no-break space."""

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, regexp_count, regexp_replace, trim
from pyspark.sql.types import StringType


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space and trim the result."""
    return trim(regexp_replace(text, r"\s+", " "))


def count_words(text: Column) -> Column:
    """Count the whitespace-delimited words in ``text``."""
    return regexp_count(text, lit(r"\S+"))


def normalize_unicode(text: Column, form: str = "NFKC") -> Column:
    """Apply Unicode normalization to ``text``. Uses a Python UDF because Spark has no built-in for this."""

    @arrow_udf(StringType())
    def normalize(texts: pa.Array) -> pa.Array:
        # ASCII is unchanged by every normalization form, so those strings stay in Arrow.
        is_non_ascii = pc.fill_null(pc.invert(pc.string_is_ascii(texts)), False)
        normalized = [
            unicodedata.normalize(form, value)
            for value in texts.filter(is_non_ascii).to_pylist()
        ]
        return pc.replace_with_mask(
            texts, is_non_ascii, pa.array(normalized, texts.type)
        )

    return normalize(text)
