"""DuckDB reference queries that define the expected operator results for the tests."""

from claimhouse import sql

FLAT_FILE_RECORDS = f"""
SELECT * EXCLUDE (sale, revenue, pii_fields), unnest(sale), unnest(revenue) FROM {sql.FILE_RECORDS}"""

_PADDED_RECORDS = """(
    SELECT * REPLACE (if(len(claims) > 0, claims, [NULL]) AS claims), len(claims) > 0 AS claimed FROM policy_records)"""

BRONZE_WITH_CLAIMLESS_SALES = f"""
SELECT * EXCLUDE (claimed) REPLACE (if(claimed, claim_no, NULL) AS claim_no)
FROM {sql.bronze_of(_PADDED_RECORDS, f"{sql.CLAIM_NO}, claimed")}"""

SALTED_IDENTIFIERS = """
SELECT sale.sale_id, customer_code, sha256('example-salt' || pii_fields.pan_number) AS pan_number_encrypted,
    sha256('example-salt' || pii_fields.aadhaar_number) AS aadhaar_number_encrypted
FROM policy_records"""

SCRUBBED_COLUMNS = """
SELECT sale.sale_id, replace(age::VARCHAR, '-', ' ') AS age, regexp_replace(city, '[^[:alnum:]]', ' ', 'g') AS city,
    regexp_replace(acquisition_channel, '[^[:alnum:]]', ' ', 'g') AS acquisition_channel,
    regexp_replace(sale.sales_mode, '[^[:alnum:]]', ' ', 'g') AS sales_mode
FROM policy_records"""

SILVER_WITH_EQUAL_CLAIMS = f"SELECT * FROM {sql.silver_of(sql.bronze_of('policy_records', sql.CLAIM_NO), 'claim_no')}"

CLAIM_METRICS_PER_POLICY = (
    f"SELECT policy_id, {sql.CLAIM_KPIS} FROM {sql.BRONZE_ROWS} GROUP BY policy_id"
)

SILVER_WITH_CLAIM_METRICS = sql.with_claim_kpis(sql.silver_of(sql.BRONZE_ROWS))

CUSTOMER_BASE = """
SELECT count(*) AS total_customers FROM (SELECT DISTINCT customer_code FROM policy_records WHERE len(claims) > 0)"""

MONTHLY_METRICS = f"""
SELECT year(sold)::INTEGER AS year, month(sold)::INTEGER AS month, sum(revenue_amt)::BIGINT AS total_revenue,
    count(customer_code) AS total_customers
FROM (SELECT {sql.parse_date("sale_date")} AS sold, revenue_amt, customer_code FROM {sql.BRONZE_ROWS})
GROUP BY ALL"""

MARCH_RETENTION = f"""
SELECT previous_customers, current_customers,
    100 * current_customers / nullif(previous_customers, 0) AS retention_rate,
    CASE WHEN coalesce(previous_customers, 0) = 0 THEN 'no_previous' WHEN current_customers IS NULL THEN 'no_current'
        ELSE 'ok' END AS status
FROM (SELECT max(total_customers) FILTER (month = 2) AS previous_customers,
        max(total_customers) FILTER (month = 3) AS current_customers
    FROM ({MONTHLY_METRICS}) WHERE year = 2023)"""

CUSTOMER_PERIODS = """
WITH states AS (
    SELECT customer_code, changed_at, city, age_group, acquisition_channel,
        to_json([city, age_group, acquisition_channel])::VARCHAR AS state
    FROM policy_feed WHERE customer_code IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_code, changed_at ORDER BY delivery_id DESC) = 1),
changes AS (
    FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_code ORDER BY changed_at))
SELECT customer_code, (row_number() OVER in_order)::INTEGER AS version_no, city, age_group, acquisition_channel,
    changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to
FROM changes WINDOW in_order AS (PARTITION BY customer_code ORDER BY changed_at)"""
