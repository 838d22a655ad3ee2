"""Tests for the bronze, silver and gold operators using hand-written records."""

import hashlib
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col

from claimhouse.operators.bronze import build_bronze, hash_identifiers
from claimhouse.schema import BRONZE_SCHEMA
from tests.support import row_multiset, frame, explain_plans, make_record

RUN_DATE = date(2024, 5, 2)


def bronze_of(spark, *records, **options):
    return build_bronze(frame(spark, records), **options)


def test_bronze_explodes_claims_to_one_row_per_element(spark):
    bronze_df = bronze_of(
        spark,
        make_record(claims=[10, None, 10]),
        make_record(claims=[]),
        make_record(claims=None),
    )
    assert bronze_df.schema.toNullable() == BRONZE_SCHEMA
    assert row_multiset(bronze_df, "claim_amount") == {(10,): 2, (None,): 1}


def test_bronze_can_keep_sales_without_claims(spark):
    records = [
        make_record(sale_id=1, claims=[None, 5]),
        make_record(sale_id=2, claims=[]),
        make_record(sale_id=3, claims=None),
    ]
    actual = row_multiset(
        bronze_of(spark, *records, keep_claimless=True, numbered=True),
        "sale_id",
        "claim_no",
        "claim_amount",
    )
    assert actual == Counter(
        [(1, 1, None), (1, 2, 5), (2, None, None), (3, None, None)]
    )


def test_bronze_flattens_null_structs_to_null_columns(spark):
    bronze_df = bronze_of(spark, make_record(sale=None, pii_fields=None))
    assert row_multiset(
        bronze_df, "sale_id", "sales_mode", "pan_number_encrypted", "revenue_id"
    ) == {(None, None, None, 1): 1}


def test_bronze_upcasts_ids_to_schema_types(spark):
    records_df = frame(spark, [make_record()]).withColumns(
        {
            "customer_code": col("customer_code").cast("int"),
            "sale": col("sale").withField("sale_id", col("sale.sale_id").cast("int")),
        }
    )
    assert build_bronze(records_df).schema.toNullable() == BRONZE_SCHEMA
    assert row_multiset(build_bronze(records_df)) == row_multiset(
        bronze_of(spark, make_record())
    )


def test_hash_identifiers_supports_any_column_without_leaking_salt_in_query_plan(spark):
    salt = "made-up-salt"
    hashed_df = hash_identifiers(
        frame(spark, [make_record(customer_code=42)]), ["customer_code"], salt
    )
    assert "customer_code" not in hashed_df.columns
    assert (
        hashed_df.first().customer_code_encrypted
        == hashlib.sha256(f"{salt}42".encode()).hexdigest()
    )
    assert salt not in explain_plans(hashed_df)
