"""Transform nested records into the bronze layer: one flat row per claim, with hashed identifiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, posexplode_outer
from pyspark.sql.types import StructType

from claimhouse.functions.hashes import hash_identifier, secret_subquery
from claimhouse.schema import BRONZE_SCHEMA, IDENTIFIERS, RECORD_SCHEMA


def cast_to_record_schema(records: DataFrame) -> DataFrame:
    """Cast record fields, matched by name at any depth, to their declared types. Other columns are unchanged."""
    declared_fields = {field.name: field for field in RECORD_SCHEMA}
    target_schema = StructType(
        [declared_fields.get(field.name, field) for field in records.schema]
    )
    # Casting rebuilds every struct and array, so skip it when the schemas differ only in nullability.
    return (
        records
        if target_schema.toNullable() == records.schema.toNullable()
        else records.to(target_schema)
    )


def flatten(records: DataFrame) -> DataFrame:
    """Expand each struct into its fields, placed after the non-struct columns. A null struct yields null fields."""
    struct_cols = [
        field.name for field in records.schema if isinstance(field.dataType, StructType)
    ]
    non_struct_cols = [name for name in records.columns if name not in struct_cols]
    return records.select(*non_struct_cols, *[f"{name}.*" for name in struct_cols])


def hash_identifiers(
    df: DataFrame, fields: Sequence[str] = IDENTIFIERS, salt: str = ""
) -> DataFrame:
    """Replace each of ``fields`` with ``<field>_encrypted``, its salted SHA-256 hash.

    The hashes still work as join keys. Tax and resident numbers are short enough to brute-force,
    which a secret salt prevents.
    """
    salt_expr = secret_subquery(df.sparkSession, salt) if salt else None
    hashes = {
        f"{name}_encrypted": hash_identifier(col(name), salt_expr) for name in fields
    }
    return df.withColumns(hashes).drop(*fields)


def explode_claims(df: DataFrame, keep_claimless: bool = False) -> DataFrame:
    """Explode ``claims`` into one row per element, with a 1-based ``claim_no`` and a ``claim_amount``.

    Rows with a null or empty array are dropped, unless ``keep_claimless`` keeps them with both columns null.
    """
    explode = posexplode_outer if keep_claimless else posexplode
    exploded_df = df.select(
        "*", explode("claims").alias("claim_no", "claim_amount")
    ).drop("claims")
    return exploded_df.withColumn("claim_no", col("claim_no") + 1)


def build_bronze(
    records: DataFrame,
    *,
    salt: str = "",
    keep_claimless: bool = False,
    numbered: bool = False,
) -> DataFrame:
    """Build bronze rows from nested records without shuffling, filling nulls or deduplicating.

    Columns outside the record schema, such as a file name, pass through as leading columns. ``numbered`` appends
    ``claim_no``. Identifiers are hashed before the claims are exploded, so hashing runs once per record.
    """
    passthrough_cols = [
        name for name in records.columns if name not in RECORD_SCHEMA.names
    ]
    hashed_df = hash_identifiers(flatten(cast_to_record_schema(records)), salt=salt)
    bronze_df = explode_claims(hashed_df, keep_claimless).select(
        *passthrough_cols, *BRONZE_SCHEMA.names, "claim_no"
    )
    return bronze_df if numbered else bronze_df.drop("claim_no")
