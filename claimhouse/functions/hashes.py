"""Hash expressions for pseudonymizing identifiers and fingerprinting wide rows."""

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, lower, sha2, unhex, when
from pyspark.sql.types import ArrayType, StructType

from claimhouse.schema import field_paths

FINGERPRINT_COLUMNS = ("_print_high", "_print_low")


def hash_identifier(value: Column, salt: Column | None = None) -> Column:
    """Return the lowercase hex SHA-256 of the value as a string, prefixed with the optional salt. Null stays null."""
    text = value.cast("string")
    return sha2(text if salt is None else concat(salt, text), 256)


def pack_digest(hex_digest: Column) -> Column:
    """Decode a lowercase hex SHA-256 digest to 32 bytes, returning null for any other input."""
    return when(hex_digest.rlike(r"\A[0-9a-f]{64}\z"), unhex(hex_digest))


def unpack_digest(packed: Column) -> Column:
    """Convert the output of :func:`pack_digest` back to lowercase hex."""
    return lower(F.hex(packed))


def secret_subquery(spark: SparkSession, value: str) -> Column:
    """Wrap ``value`` in a scalar subquery. Unlike a literal, it does not appear in query plans or event logs."""
    return spark.createDataFrame(pa.table({"secret": [value]})).scalar()


def fingerprint(schema: StructType) -> list[Column]:
    """Return a 128-bit hash of all fields in ``schema`` as the two ``FINGERPRINT_COLUMNS``.

    Spark's hash functions skip nulls, so a null flag is hashed for each field and numeric arrays are cast to
    strings. This distinguishes null from 0, '', an empty array and a struct of nulls.
    """
    field_types = field_paths(schema)
    hash_inputs = [f"isnull({path})" for path in field_types]
    for path, data_type in field_types.items():
        if not isinstance(data_type, StructType):
            hash_inputs.append(
                f"string({path})" if isinstance(data_type, ArrayType) else path
            )
    return [
        expr(f"xxhash64({seed}, {', '.join(hash_inputs)})").alias(name)
        for seed, name in enumerate(FINGERPRINT_COLUMNS)
    ]
