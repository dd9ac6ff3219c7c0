"""CSV, JSON and ORC exports that round-trip losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark's default timestamp formats truncate to milliseconds.
_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# RFC 4180 quoting, with a fixed record separator so that line breaks inside a value are preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # The default is NUL, which would strip NUL characters from values.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

FORMAT_OPTIONS = {
    "csv": _CSV_OPTIONS | _TIMESTAMP_OPTIONS,
    "json": _TIMESTAMP_OPTIONS,
    "orc": {},
}


def write_export(df: DataFrame, path: str, file_format: str) -> None:
    """Write ``df`` to a new folder at ``path``. In CSV, a null is an empty field and an empty string is ``""``."""
    df.write.format(file_format).options(**FORMAT_OPTIONS[file_format]).save(path)


def read_export(
    spark: SparkSession, path: str, file_format: str, schema: StructType | str
) -> DataFrame:
    """Read an export written by ``write_export``. A record that doesn't match ``schema`` fails the job."""
    reader = (
        spark.read.format(file_format)
        .schema(schema)
        .options(mode="FAILFAST", **FORMAT_OPTIONS[file_format])
    )
    if file_format == "csv":
        # An empty field is always read as null. Setting nullValue to a sentinel that matches no value stops
        # Spark from reading a quoted empty string as null too.
        reader = reader.options(multiLine=True, nullValue=uuid.uuid4().hex)
    return reader.load(path)
