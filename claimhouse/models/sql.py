"""DuckDB reference queries for the tests: the rows each model must score and the baselines it must beat."""

from claimhouse import sql

RATED_CELLS = f"""
SELECT age_group, acquisition_channel, city, count(*) AS record_count, {sql.total("len(claims)")} AS claim_count
FROM {sql.DATED_SALES} WHERE age_group <> '' AND acquisition_channel <> '' AND city <> '' GROUP BY ALL"""

HOLDOUT_SALES = f"""
SELECT sale.sale_id, customer_code, {sql.CLAIM_COUNT} > 0 AS has_claim
FROM {sql.DATED_SALES} WHERE sale_day >= '2023-07-01'"""

_POSITIVE_CLAIMS = f"""(
    FROM (SELECT sale_day, sale.sale_id, {sql.CLAIM_NO}, unnest(claims) AS claim_amount FROM {sql.DATED_SALES})
    WHERE claim_amount > 0)"""

HOLDOUT_CLAIMS = f"SELECT sale_id, claim_no, claim_amount FROM {_POSITIVE_CLAIMS} WHERE sale_day >= '2023-07-01'"

MEDIAN_TRAINING_CLAIM = (
    f"SELECT median(claim_amount) FROM {_POSITIVE_CLAIMS} WHERE sale_day < '2023-07-01'"
)

MISSING_AND_HELD_OUT_PREMIUMS = f"""
SELECT sale.sale_id, if(sale.final_premium_amt IS NULL, 'missing', 'held_out') AS row_kind, base_premium_amt,
    sale.final_premium_amt
FROM {sql.DATED_SALES} WHERE sale.sale_id IS NOT NULL AND base_premium_amt > 0
    AND (row_kind = 'missing' OR sale.final_premium_amt > 0 AND sale.sale_id % 5 = 0)"""

CUSTOMERS_AT_CUTOFF = f"""
SELECT customer_code, max(sale_day) FILTER (sale_day < '2023-10-01') AS last_sale,
    bool_or(sale_day BETWEEN '2023-10-01' AND '2023-12-31') AS bought_again
FROM {sql.DATED_SALES} WHERE customer_code IS NOT NULL GROUP BY 1 HAVING last_sale IS NOT NULL"""

CUSTOMER_METRICS = f"""
SELECT customer_code, count(*) AS record_count, {sql.total("greatest(sale.final_premium_amt, 0)")} AS premium_total,
    {sql.total("len(claims)")} AS claim_count
FROM {sql.DATED_SALES} WHERE customer_code IS NOT NULL GROUP BY 1"""

CUSTOMER_CODES = (
    "SELECT DISTINCT customer_code FROM policy_records WHERE customer_code IS NOT NULL"
)

DECEMBER_REVENUE = f"""
WITH sales AS (FROM {sql.DATED_SALES} WHERE acquisition_channel IS NOT NULL AND revenue.revenue_amt IS NOT NULL),
days AS (
    SELECT acquisition_channel, DATE '2023-12-01' + unnest(range(31))::INTEGER AS sale_day
    FROM (SELECT DISTINCT acquisition_channel FROM sales WHERE sale_day < '2023-12-01'))
SELECT acquisition_channel, sale_day, {sql.total("revenue.revenue_amt")} AS actual_revenue
FROM days LEFT JOIN sales USING (acquisition_channel, sale_day) GROUP BY ALL"""

MEAN_REVENUE_OF_LAST_WEEKS = f"""
SELECT acquisition_channel, sum(revenue.revenue_amt) / 28 AS level
FROM {sql.DATED_SALES} WHERE sale_day BETWEEN '2023-11-03' AND '2023-11-30' GROUP BY 1"""
