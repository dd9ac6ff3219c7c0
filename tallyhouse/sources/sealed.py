"""Row encryption with an ephemeral key, so stored data is unreadable once the process exits."""

import secrets

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aes_decrypt,
    aes_encrypt,
    array,
    from_json,
    inline,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class EphemeralCipher:
    """Encrypts rows with AES-GCM. The random key is never persisted, so files left by a crash can't be decrypted."""

    def __init__(self, spark: SparkSession):
        # Keep the key in a DataFrame, because a literal would leak into query plans and event logs.
        self._key = spark.createDataFrame(pa.table({"key": [secrets.token_bytes(32)]}))

    def close(self, df: DataFrame) -> DataFrame:
        """Encrypt each row into a single binary column, ``sealed``."""
        return df.select(
            aes_encrypt(
                to_json(struct("*"), _TIMESTAMP_OPTIONS), self._key.scalar()
            ).alias("sealed")
        )

    def open(self, encrypted_df: DataFrame, schema: StructType) -> DataFrame:
        """Decrypt the output of ``close`` back into rows with their original ``schema``."""
        plaintext = aes_decrypt("sealed", self._key.scalar()).cast("string")
        return encrypted_df.select(
            inline(
                array(
                    from_json(
                        plaintext, schema, _TIMESTAMP_OPTIONS | {"mode": "FAILFAST"}
                    )
                )
            )
        )
