"""Reconciliation of row counts and claim totals across the source, bronze and silver layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from claimhouse.functions.dates import month_label, parse_date
from claimhouse.functions.hashes import fingerprint
from claimhouse.operators.bronze import build_bronze
from claimhouse.operators.silver import fill_nulls
from claimhouse.schema import BRONZE_SCHEMA


def reconcile_layers(records: DataFrame) -> DataFrame:
    """Return source record counts with bronze and silver row counts and claim totals, per sale month.

    Bronze drops records without claims, and silver deduplicates identical claims. All three layers are counted in
    one pass, using a row fingerprint to identify each silver row.
    """
    rows = fill_nulls(build_bronze(records, keep_claimless=True, numbered=True))
    claim_no = col("claim_no")
    claim_count = col("claims")
    amount = col("claim_amount")
    month = month_label(parse_date("sale_date")).alias("sale_month")
    deduplicated = rows.groupBy(month, amount, *fingerprint(BRONZE_SCHEMA)).agg(
        count_if(claim_no <= 1).alias("records"),
        count_if(claim_no == 0).alias("claimless"),
        count_if(claim_no > 0).alias("claims"),
    )
    return deduplicated.groupBy("sale_month").agg(
        F.sum("records").alias("source_records"),
        F.sum("claimless").alias("claimless_records"),
        F.sum(claim_count).alias("bronze_rows"),
        count_if(claim_count > 0).alias("silver_rows"),
        F.sum(claim_count * amount).alias("bronze_claim_total"),
        F.sum(amount).alias("silver_claim_total"),
    )
