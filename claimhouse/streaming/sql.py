"""DuckDB reference queries used in tests to verify the final output of the streaming jobs."""

from claimhouse import sql

BRONZE_FROM_LINES = f"""
SELECT line_id, claim_no, * EXCLUDE (line_id, claim_no)
FROM {sql.bronze_of(sql.LINE_RECORDS, f"line_id, {sql.CLAIM_NO}")}"""

SILVER_FROM_FEED = f"SELECT * FROM {sql.silver_of(sql.bronze_of('policy_feed'))}"

FEED_CLAIM_KPIS = f"""
SELECT policy_id, {sql.CLAIM_KPIS}, max(received_at) AS last_received_at
FROM (SELECT policy_id, received_at, unnest(claims) AS claim_amount FROM policy_feed) GROUP BY policy_id"""

ON_TIME_AND_LATE_REVENUE = f"""
WITH entries AS (
    SELECT sale_day, amount, min(received_at)::DATE - sale_day > 3 AS late
    FROM (SELECT sale.sale_id, {sql.SALE_DAY} AS sale_day, revenue.revenue_amt AS amount, received_at FROM policy_feed)
    WHERE sale_id IS NOT NULL AND sale_day IS NOT NULL AND amount IS NOT NULL
    GROUP BY sale_id, sale_day, amount)
SELECT sale_day, count(*) FILTER (NOT late) AS on_time_count, {sql.total("if(late, 0, amount)")} AS on_time_revenue,
    count(*) FILTER (late) AS late_count, {sql.total("if(late, amount, 0)")} AS late_revenue
FROM entries GROUP BY sale_day"""

CLAIM_ALERTS = f"""
WITH history AS (
    SELECT policy_id, count(amount) AS n, sum(amount) AS summed, avg(amount) AS avg_claim_amount
    FROM (SELECT policy_id, unnest(claims) AS amount FROM policy_records) GROUP BY policy_id)
SELECT delivery_id, claim_no, policy_id, sale_id, customer_code, claim_amount, avg_claim_amount
FROM {sql.bronze_of("policy_feed", f"delivery_id, {sql.CLAIM_NO}")} JOIN history USING (policy_id)
WHERE summed > 0 AND claim_amount::HUGEINT * n > 5 * summed"""

CURRENT_CUSTOMER_COUNTS = f"""
WITH newest AS (
    FROM policy_feed WHERE customer_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_code ORDER BY {sql.NEWEST_FIRST}) = 1)
SELECT dimension, dimension_value, count(*) AS customers
FROM (SELECT unnest(['age_group', 'acquisition_channel', 'city']) AS dimension,
    unnest([age_group, acquisition_channel, city]) AS dimension_value FROM newest)
GROUP BY ALL"""
