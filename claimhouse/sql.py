"""Building blocks for the DuckDB statements in each package's ``sql`` module.

Those statements say as plainly as possible what a query returns, with no regard for scale. The tests run them
over the same tables and compare.
"""

from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from claimhouse.schema import RECORD_SCHEMA

DISTINCT_RECORDS = "(SELECT DISTINCT * FROM policy_records)"
CLAIM_COUNT = "coalesce(len(claims), 0)"
NEWEST_FIRST = "changed_at DESC NULLS LAST, delivery_id DESC"

CLAIM_KPIS = """count(*) AS total_claims, sum(claim_amount)::BIGINT AS total_claim_amount,
    avg(claim_amount) AS avg_claim_amount"""


def total(value: str) -> str:
    """A 64-bit sum that is 0 when there is nothing to add."""
    return f"coalesce(sum({value}), 0)::BIGINT"


def parse_date(
    text: str, pattern: str = r"\d{4}-\d\d?-\d\d?", layout: str = "%Y-%m-%d"
) -> str:
    """The date at the start of a text, or null."""
    head = f"regexp_extract(trim({text}, ' '), '^[^ T]*')"
    return f"""CASE WHEN regexp_full_match({head}, '{pattern}') AND NOT contains({head}, '0000')
        THEN try_strptime({head}, '{layout}')::DATE END"""


def month_of(day: str) -> str:
    """A date's month as yyyy-MM, or 'unknown'."""
    return f"coalesce(left(({day})::VARCHAR, 7), 'unknown')"


SALE_DAY = parse_date("sale.sale_date")
DATED_SALES = f"(SELECT *, {SALE_DAY} AS sale_day FROM {DISTINCT_RECORDS})"


def bronze_of(records: str, extra: str = "") -> str:
    """A subquery with the bronze rows of nested records, followed by ``extra`` columns."""
    return f"""(
    SELECT customer_code, age, age_group, city, acquisition_channel, policy_id, base_coverage_amt, base_premium_amt,
        date, day, month, year, day_type, sale.sale_id, sale.sale_date, sale.final_premium_amt, sale.sales_mode,
        revenue.revenue_id, revenue.revenue_date, revenue.revenue_amt, unnest(claims) AS claim_amount,
        sha256(pii_fields.pan_number) AS pan_number_encrypted,
        sha256(pii_fields.aadhaar_number) AS aadhaar_number_encrypted, {extra}
    FROM {records})"""


CLAIM_NO = "generate_subscripts(claims, 1)::INTEGER AS claim_no"
BRONZE_ROWS = bronze_of("policy_records")


def silver_of(bronze: str, extra: str = "") -> str:
    """A subquery with the silver rows of bronze rows, loaded on 2 May 2024 and followed by ``extra`` columns."""
    return f"""(
    SELECT DISTINCT coalesce(sale_id, 0) AS sale_id, coalesce(sale_date, '') AS sale_date,
        coalesce(final_premium_amt, 0) AS final_premium_amt, coalesce(sales_mode, '') AS sales_mode,
        coalesce(revenue_id, 0) AS revenue_id, coalesce(revenue_date, '') AS revenue_date,
        coalesce(revenue_amt, 0) AS revenue_amt, coalesce(customer_code, 0) AS customer_code,
        replace(coalesce(age, 0)::VARCHAR, '-', ' ') AS age, coalesce(age_group, '') AS age_group,
        coalesce(city, '') AS city, coalesce(acquisition_channel, '') AS acquisition_channel,
        coalesce(policy_id, '') AS policy_id, coalesce(base_coverage_amt, 0) AS base_coverage_amt,
        coalesce(base_premium_amt, 0) AS base_premium_amt, coalesce(date, '') AS date, coalesce(day, 0) AS day,
        coalesce(month, 0) AS month, coalesce(year, 0) AS year, coalesce(day_type, '') AS day_type,
        coalesce(claim_amount, 0) AS claim_amount, coalesce(pan_number_encrypted, '') AS pan_number_encrypted,
        coalesce(aadhaar_number_encrypted, '') AS aadhaar_number_encrypted, '02-05-2024' AS etl_date, {extra}
    FROM {bronze})"""


def with_claim_kpis(claims: str) -> str:
    """A statement for claim rows with their policy's figures."""
    return f"""
    WITH claim_rows AS (FROM {claims})
    SELECT policy_id, * EXCLUDE (policy_id) FROM claim_rows
    LEFT JOIN (SELECT policy_id, {CLAIM_KPIS} FROM claim_rows GROUP BY policy_id) USING (policy_id)"""


def json_type(text: str) -> str:
    """'OBJECT', 'ARRAY' and so on for well-formed JSON, else null. DuckDB alone would let NaN and stray commas pass."""
    outside_strings = rf"""regexp_replace({text}, '"(\\.|[^"\\])*"', '""', 'g')"""
    lax = rf"regexp_matches({outside_strings}, '(?i),\s*[\]}}]|nan|inf')"
    return f"json_type(CASE WHEN json_valid({text}) AND NOT {lax} THEN {text} END)"


def cast_json(value: str, kind: DataType) -> str:
    """A JSON value as ``kind``, or null if it is ill-typed."""
    if isinstance(kind, StructType):
        fields = ", ".join(
            f"'{name}': " + cast_json(f"({value} -> '{name}')", kind[name].dataType)
            for name in kind.names
        )
        return f"CASE WHEN json_type({value}) = 'OBJECT' THEN {{{fields}}} END"
    if isinstance(kind, ArrayType):
        elements = f"json_extract({value}, '$[*]')"
        element = cast_json("e", kind.elementType)
        ill_typed = (
            f"[e FOR e IN {elements} IF json_type(e) <> 'NULL' AND {element} IS NULL]"
        )
        well_typed = f"json_type({value}) = 'ARRAY' AND len({ill_typed}) = 0"
        return f"CASE WHEN {well_typed} THEN [{element} FOR e IN {elements}] END"
    if isinstance(kind, StringType):
        return f"({value} ->> '$')"
    return f"CASE WHEN json_type({value}) LIKE '%BIGINT' THEN try_cast({value}::VARCHAR AS {kind.simpleString()}) END"


JSON_FILES = f"""(
    SELECT *, list_bool_and([coalesce(json_type(d) = 'OBJECT', false) FOR d IN docs]) IS NOT FALSE
        AND docs IS NOT NULL AS readable
    FROM (SELECT *, CASE kind WHEN 'ARRAY' THEN json_extract(content, '$[*]') WHEN 'OBJECT' THEN [content::JSON] END
            AS docs
        FROM (SELECT *, {json_type("content")} AS kind FROM policy_files)))"""

FILE_RECORDS = f"""(
    SELECT file_name, unnest({cast_json("doc", RECORD_SCHEMA)})
    FROM (SELECT file_name, unnest(docs) AS doc FROM {JSON_FILES} WHERE readable))"""

OBJECT_LINES = f"""(
    FROM (SELECT line_id, received_at, CASE WHEN {json_type("body")} = 'OBJECT' THEN body::JSON END AS doc
        FROM policy_lines)
    WHERE doc IS NOT NULL)"""

LINE_RECORDS = f"(SELECT line_id, doc, unnest({cast_json('doc', RECORD_SCHEMA)}) FROM {OBJECT_LINES})"
