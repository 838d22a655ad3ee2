"""Schemas for policy records and the layers derived from them."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
NUMBER = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()


def struct_of(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Source record schema: one sale of a policy to a customer, with its claims.
RECORD_SCHEMA = struct_of(
    customer_code=ID,
    age=NUMBER,
    age_group=TEXT,
    city=TEXT,
    acquisition_channel=TEXT,
    policy_id=TEXT,
    base_coverage_amt=NUMBER,
    base_premium_amt=NUMBER,
    sale=struct_of(
        sale_id=ID, sale_date=TEXT, final_premium_amt=NUMBER, sales_mode=TEXT
    ),
    revenue=struct_of(revenue_id=ID, revenue_date=TEXT, revenue_amt=NUMBER),
    claims=ArrayType(NUMBER),
    date=TEXT,
    day=NUMBER,
    month=NUMBER,
    year=NUMBER,
    day_type=TEXT,
    pii_fields=struct_of(pan_number=TEXT, aadhaar_number=TEXT),
)

# Delivery metadata that the feed prepends to each record.
DELIVERY_SCHEMA = struct_of(delivery_id=ID, received_at=TIMESTAMP, changed_at=TIMESTAMP)

# The tax (PAN) and resident (Aadhaar) ID fields, and the placeholders that sources use for missing values.
IDENTIFIERS = ("pan_number", "aadhaar_number")
IDENTIFIER_PLACEHOLDERS = ("", "NA")

# Customer dimensions that the gold layer and the reports group by.
DIMENSIONS = ("age_group", "acquisition_channel", "city")

# One row per claim with its parent record's fields, in the column order that bronze consumers expect.
BRONZE_SCHEMA = struct_of(
    customer_code=ID,
    age=NUMBER,
    age_group=TEXT,
    city=TEXT,
    acquisition_channel=TEXT,
    policy_id=TEXT,
    base_coverage_amt=NUMBER,
    base_premium_amt=NUMBER,
    date=TEXT,
    day=NUMBER,
    month=NUMBER,
    year=NUMBER,
    day_type=TEXT,
    sale_id=ID,
    sale_date=TEXT,
    final_premium_amt=NUMBER,
    sales_mode=TEXT,
    revenue_id=ID,
    revenue_date=TEXT,
    revenue_amt=NUMBER,
    claim_amount=NUMBER,
    pan_number_encrypted=TEXT,
    aadhaar_number_encrypted=TEXT,
)

# Stored record schema: flattened with hashed identifiers like bronze, but the claims array is not exploded.
FLAT_RECORD_SCHEMA = StructType(
    [
        RECORD_SCHEMA["claims"] if field.name == "claim_amount" else field
        for field in BRONZE_SCHEMA
    ]
)

# The bronze columns in the order that silver consumers expect.
SILVER_ORDER = (
    "sale_id",
    "sale_date",
    "final_premium_amt",
    "sales_mode",
    "revenue_id",
    "revenue_date",
    "revenue_amt",
    "customer_code",
    "age",
    "age_group",
    "city",
    "acquisition_channel",
    "policy_id",
    "base_coverage_amt",
    "base_premium_amt",
    "date",
    "day",
    "month",
    "year",
    "day_type",
    "claim_amount",
    "pan_number_encrypted",
    "aadhaar_number_encrypted",
)


def field_paths(schema: StructType, prefix: str = "") -> dict[str, DataType]:
    """Map each field's dotted path to its data type, listing each struct just before its nested fields."""
    paths = {}
    for field in schema:
        paths[prefix + field.name] = field.dataType
        if isinstance(field.dataType, StructType):
            paths |= field_paths(field.dataType, f"{prefix}{field.name}.")
    return paths
