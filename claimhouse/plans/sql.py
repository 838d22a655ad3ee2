"""DuckDB reference queries that define the expected batch job results for the tests."""

from claimhouse import sql

_FILE_BRONZE = sql.bronze_of(sql.FILE_RECORDS)

BRONZE_FROM_FILES = f"SELECT * FROM {_FILE_BRONZE}"

SILVER_ROWS = f"SELECT * FROM {sql.silver_of(sql.BRONZE_ROWS)}"

CLAIMS_WITH_POLICY_KPIS = sql.with_claim_kpis(sql.BRONZE_ROWS)

FILE_CLAIMS_WITH_POLICY_KPIS = sql.with_claim_kpis(_FILE_BRONZE)

CUSTOMER_COUNT_BY_AGE_GROUP = f"SELECT age_group, count(customer_code) AS customer_count FROM {sql.BRONZE_ROWS} GROUP BY 1"

CUSTOMER_COUNT_BY_CHANNEL = f"""
SELECT acquisition_channel, count(customer_code) AS customer_count FROM {sql.BRONZE_ROWS} GROUP BY 1"""

CUSTOMER_COUNT_BY_CITY = f"SELECT city, count(customer_code) AS customer_count FROM {sql.BRONZE_ROWS} GROUP BY 1"

CONTROL_TOTALS = f"""
WITH bronze AS MATERIALIZED {_FILE_BRONZE},
figures (content, row_count, control_total) AS (
    SELECT 'claims', count(*), {sql.total("claim_amount")} FROM bronze
    UNION ALL SELECT 'silver', count(*), {sql.total("claim_amount")} FROM {sql.silver_of("bronze")}
    UNION ALL SELECT 'ages', count(DISTINCT [age_group]), count(customer_code) FROM bronze
    UNION ALL SELECT 'channels', count(DISTINCT [acquisition_channel]), count(customer_code) FROM bronze
    UNION ALL SELECT 'cities', count(DISTINCT [city]), count(customer_code) FROM bronze),
outputs (output_kind, output_name, content) AS (VALUES
    ('folder', 'bronze', 'claims'), ('table', 'InsuranceTransactions', 'claims'), ('folder', 'silver', 'silver'),
    ('folder', 'claim_policy', 'claims'), ('table', 'transformed_df', 'claims'),
    ('folder', 'age_group', 'ages'), ('table', 'age_group_distribution', 'ages'),
    ('folder', 'acquisition_channel', 'channels'), ('table', 'acquisition_channel_distribution', 'channels'),
    ('folder', 'city_distribution', 'cities'), ('table', 'city_distribution', 'cities'))
SELECT output_kind, output_name, row_count, control_total FROM outputs JOIN figures USING (content)"""

RECORD_AND_FEED_CLAIMS = f"SELECT * FROM {sql.BRONZE_ROWS} UNION ALL SELECT * FROM {sql.bronze_of('policy_feed')}"

ROWS_PER_LOAD = f"""
SELECT strftime(received_at, '%Y-%m') AS load_id, count(*) AS row_count, {sql.total("amount")} AS claim_total,
    count(DISTINCT sale_id) AS sale_count
FROM (SELECT received_at, sale.sale_id, unnest(claims) AS amount FROM policy_feed) GROUP BY 1"""

FILE_LEDGER = f"""
WITH verdicts AS (
    SELECT file_name, CASE WHEN NOT readable THEN 'unreadable'
        WHEN row_number() OVER (PARTITION BY content ORDER BY landed_at, file_name) > 1 THEN 'copy'
        ELSE 'loaded' END AS status
    FROM {sql.JSON_FILES}),
claims AS (SELECT file_name AS source, unnest(claims) AS amount FROM {sql.FILE_RECORDS})
SELECT file_name, status, count(source) AS bronze_rows, {sql.total("amount")} AS claim_total
FROM verdicts LEFT JOIN claims ON source = if(status = 'loaded', file_name, NULL)
GROUP BY ALL"""

_SALE_MONTH = f"{sql.month_of(sql.SALE_DAY)} AS sale_month"

MONTHS_AFTER_BACKFILL = f"""
SELECT sale_month, count(*) AS row_count, {sql.total("amount")} AS claim_total,
    if(sale_month = '2023-03', 2, 1) AS written_by_run
FROM (SELECT {_SALE_MONTH}, unnest(claims) AS amount FROM policy_records
    UNION ALL SELECT {_SALE_MONTH}, unnest(claims) FROM policy_feed WHERE sale_month = '2023-03')
GROUP BY sale_month"""

CURRENT_RECORDS = f"""
WITH newest AS (
    FROM policy_feed WHERE sale.sale_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sale.sale_id ORDER BY {sql.NEWEST_FIRST}) = 1)
SELECT sale.sale_id, delivery_id, customer_code, policy_id, city, sale.sale_date, sale.final_premium_amt,
    revenue.revenue_amt, claims
FROM (FROM newest UNION ALL BY NAME FROM policy_records r ANTI JOIN newest n ON r.sale.sale_id = n.sale.sale_id)"""

CURRENT_CLAIM_KPIS = f"""
SELECT policy_id, {sql.CLAIM_KPIS}
FROM (SELECT policy_id, unnest(claims) AS claim_amount FROM ({CURRENT_RECORDS})) GROUP BY policy_id"""

ERASURE_RECEIPTS = """
WITH layer AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, *
    FROM (SELECT customer_code, pii_fields.pan_number, pii_fields.aadhaar_number, unnest(claims) FROM policy_records)),
matches AS (
    SELECT request_id, row_id, customer_code FROM erasure_requests JOIN layer USING (pan_number)
    WHERE pan_number NOT IN ('', 'NA')
    UNION
    SELECT request_id, row_id, customer_code FROM erasure_requests JOIN layer USING (aadhaar_number)
    WHERE aadhaar_number NOT IN ('', 'NA'))
SELECT request_id, count(row_id) AS matched_rows, count(DISTINCT customer_code) AS matched_customers,
    (SELECT count(*) FROM layer ANTI JOIN matches USING (row_id)) AS rows_left
FROM erasure_requests LEFT JOIN matches USING (request_id) GROUP BY request_id"""

_BOTH_RUNS = "(SELECT 1 AS run, * FROM policy_records UNION ALL BY NAME SELECT 2 AS run, * FROM policy_feed)"

TABLE_SNAPSHOTS = f"""
WITH figures AS (
    SELECT run, unnest(['InsuranceTransactions', 'transformed_df', 'age_group_distribution',
            'acquisition_channel_distribution', 'city_distribution']) AS table_name,
        unnest([count(loaded), count(loaded), count(DISTINCT [age_group]) FILTER (loaded),
            count(DISTINCT [acquisition_channel]) FILTER (loaded), count(DISTINCT [city]) FILTER (loaded)]) AS added,
        unnest([sum(claim_amount), sum(claim_amount), count(customer_code), count(customer_code),
            count(customer_code)]) AS amount
    FROM (VALUES (1), (2)) runs (run) LEFT JOIN {sql.bronze_of(_BOTH_RUNS, "run, true AS loaded")} USING (run)
    GROUP BY run),
moments (run_no, moment, last_finished) AS (
    VALUES (1, 'stopped', 0), (1, 'finished', 1), (2, 'stopped', 1), (2, 'finished', 2))
SELECT run_no, moment, table_name, {sql.total("if(run <= last_finished, added, 0)")} AS row_count,
    {sql.total("if(run <= last_finished, amount, 0)")} AS control_total
FROM moments, figures GROUP BY ALL"""


def _dimension_sql(name: str, attributes: str) -> str:
    """Build SQL for a dimension's key and attributes, assigning keys by first load, then attributes (nulls first)."""
    order_by = ", ".join(
        f"{attribute} NULLS FIRST" for attribute in attributes.split(", ")
    )
    return f"dense_rank() OVER (ORDER BY first_{name}_run, {order_by}) AS {name}_key, {attributes}"


_CUSTOMER = "customer_code, age_group, city, acquisition_channel"
_POLICY = "policy_id, base_coverage_amt, base_premium_amt"

SALES_WITH_DIMENSIONS = f"""
SELECT run AS load_no, sale.sale_id, sale.final_premium_amt, {_dimension_sql("customer", _CUSTOMER)},
    {_dimension_sql("policy", _POLICY)}, {_dimension_sql("day", "sale_day")},
    {sql.CLAIM_COUNT} AS claim_count, coalesce(list_sum(claims), 0)::BIGINT AS claim_total
FROM (SELECT *, {sql.SALE_DAY} AS sale_day, min(run) OVER (PARTITION BY {_CUSTOMER}) AS first_customer_run,
        min(run) OVER (PARTITION BY {_POLICY}) AS first_policy_run,
        min(run) OVER (PARTITION BY sale_day) AS first_day_run
    FROM {_BOTH_RUNS})"""

ROWS_PER_ARRIVAL_MONTH = f"""
SELECT strftime(received_at, '%Y-%m') AS arrival_month, count(*) AS row_count, {sql.total("amount")} AS claim_total,
    count(DISTINCT received_at::DATE) AS arrival_days
FROM (SELECT received_at, unnest(claims) AS amount FROM policy_feed) GROUP BY 1"""
