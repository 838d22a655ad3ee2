"""Validation, profiling and cleansing of typed records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    concat_ws,
    count_if,
    day,
    length,
    lit,
    month,
    posexplode,
    struct,
    when,
    year,
)
from pyspark.sql.types import IntegralType, StringType

from claimhouse.functions.amounts import total
from claimhouse.functions.dates import parse_date_lenient, parse_date, sale_day
from claimhouse.functions.text import has_text, normalize_name
from claimhouse.operators.bronze import flatten, hash_identifiers
from claimhouse.operators.skew import join_lookup
from claimhouse.schema import RECORD_SCHEMA, field_paths
from claimhouse.sinks.partitioned import write_partitioned
from claimhouse.sizes import with_size_stats

MAX_AGE = 120

# Maps each parsed date column to its free-text source field.
DATE_FIELDS = {
    "sale_day": "sale.sale_date",
    "revenue_day": "revenue.revenue_date",
    "calendar_day": "date",
}


def validation_rules() -> dict[str, Column]:
    """Return named failure conditions for records that would distort gold metrics. A null condition passes."""
    calendar_date = parse_date("date")
    return {
        "no_customer": col("customer_code").isNull(),
        "no_policy": col("policy_id").isNull() | (col("policy_id") == ""),
        "no_sale": col("sale.sale_id").isNull(),
        "bad_sale_date": sale_day().isNull(),
        "bad_age": ~col("age").between(0, MAX_AGE),
        "negative_premium": col("sale.final_premium_amt") < 0,
        "negative_claim": array_min("claims") < 0,
        "calendar_mismatch": (
            (col("day") != day(calendar_date))
            | (col("month") != month(calendar_date))
            | (col("year") != year(calendar_date))
        ),
    }


def validate(records: DataFrame, output_dir: str, salt: str = "") -> DataFrame:
    """Split the records into ``outcome=passed`` and ``outcome=quarantined`` under ``folder``; return the latter.

    Both are flat, with hashed identifiers. ``reasons`` names every rule that a record breaks.
    """
    reasons = concat_ws(
        ",",
        *[when(is_violated, name) for name, is_violated in validation_rules().items()],
    )
    rows = hash_identifiers(flatten(records.withColumn("reasons", reasons)), salt=salt)
    rows = rows.withColumn(
        "outcome", when(has_text("reasons"), "quarantined").otherwise("passed")
    )
    return (
        write_partitioned(rows, output_dir, "outcome")
        .filter(col("outcome") == "quarantined")
        .drop("outcome")
    )


def profile_columns(records: DataFrame) -> DataFrame:
    """Profile each scalar field: null, placeholder (0 or "") and distinct counts, numeric range and maximum length.

    A single scan unpivots the fields and counts each value; all statistics are derived from those counts.
    """
    scalar_types = (IntegralType, StringType)
    dtypes = {
        path: dtype
        for path, dtype in field_paths(records.schema).items()
        if isinstance(dtype, scalar_types)
    }
    cells = [
        struct(
            (col(path) if isinstance(dtype, IntegralType) else lit(None))
            .cast("long")
            .alias("number"),
            (col(path) if isinstance(dtype, StringType) else lit(None))
            .cast("string")
            .alias("text"),
        )
        for path, dtype in dtypes.items()
    ]
    unpivoted = records.select(posexplode(array(*cells)).alias("place", "cell"))
    value_counts = unpivoted.groupBy("place", "cell.number", "cell.text").count()
    # Ensure one output row per field, even if the table is empty.
    field_indices = records.sparkSession.range(0, len(dtypes), 1, 1).select(
        col("id").cast("int").alias("place")
    )
    value_counts = value_counts.unionByName(field_indices, allowMissingColumns=True)

    number = col("number")
    text = col("text")
    count = col("count")
    is_null = number.isNull() & text.isNull()
    return value_counts.groupBy(
        lit(list(dtypes))[col("place")].alias("field_path")
    ).agg(
        total(when(is_null, count)).alias("null_count"),
        total(when((number == 0) | (text == ""), count)).alias("filler_count"),
        count_if(~is_null).alias("distinct_count"),
        F.min(number).alias("min_number"),
        F.max(number).alias("max_number"),
        F.max(length(text)).alias("max_length"),
    )


def normalise_dates(records: DataFrame) -> DataFrame:
    """Parse each record's three date fields and count the non-empty values that fail to parse."""
    parsed = records.withColumns(
        {name: parse_date_lenient(path) for name, path in DATE_FIELDS.items()}
    )
    failures = sum(
        when(has_text(path) & col(name).isNull(), 1).otherwise(0)
        for name, path in DATE_FIELDS.items()
    )
    return parsed.select("sale.sale_id", *DATE_FIELDS, failures.alias("failed_dates"))


def find_duplicate_sales(records: DataFrame) -> DataFrame:
    """Return the record count, distinct version count and differing fields of each sale with multiple records.

    Sale IDs are counted first, so full records are compared only for the few duplicated sales.
    """
    keyed = records.select("sale.sale_id", *RECORD_SCHEMA.names).dropna(
        subset="sale_id"
    )
    duplicate_ids = (
        keyed.groupBy("sale_id")
        .agg(F.count("*").alias("record_count"))
        .filter(col("record_count") > 1)
    )
    versions = join_lookup(
        keyed, with_size_stats(duplicate_ids), ["sale_id"], rows_per_key="record_count"
    ).distinct()
    # Wrap values in a struct so that min and max compare nulls instead of skipping them.
    differing = [
        when(F.min(struct(name)) != F.max(struct(name)), name)
        for name in RECORD_SCHEMA.names
    ]
    return versions.groupBy("sale_id", "record_count").agg(
        F.count("*").alias("version_count"),
        concat_ws(",", *differing).alias("differing_fields"),
    )


def canonicalise_spellings(records: DataFrame, column: str) -> DataFrame:
    """Map each spelling in ``column`` to the most frequent variant that differs only in form, case or punctuation."""
    spellings = (
        records.dropna(subset=column)
        .groupBy(column)
        .agg(F.count("*").alias("record_count"))
    )
    spellings = spellings.withColumn("match_key", normalize_name(column))
    most_frequent = F.min(struct(-col("record_count"), column))[column].alias(
        f"canonical_{column}"
    )
    canonical_spellings = spellings.groupBy("match_key").agg(
        most_frequent, F.count("*").alias("spellings")
    )
    joined = join_lookup(
        spellings, canonical_spellings, ["match_key"], rows_per_key="spellings"
    )
    return joined.select(column, "record_count", "match_key", f"canonical_{column}")
