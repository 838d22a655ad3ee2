"""DuckDB reference queries used by the tests to verify the exact (non-approximate) reports."""

from claimhouse import sql

_CLAIM_SUMS = f"{sql.total('len(claims)')} AS claim_count, {sql.total('list_sum(claims)')} AS claim_total"
_PREMIUMS = f"{sql.total('sale.final_premium_amt')} AS premium_total"
_REVENUE_DAY = sql.parse_date("revenue.revenue_date")

_ACTIVE_MONTHS = f"""(
    SELECT DISTINCT customer_code, date_trunc('month', sale_day)::DATE AS active
    FROM {sql.DATED_SALES} WHERE customer_code IS NOT NULL AND sale_day IS NOT NULL)"""

CUSTOMERS_PER_DIMENSION = """
SELECT dimension, dimension_value, count(DISTINCT customer_code) AS customers,
    count(DISTINCT customer_code) FILTER (len(claims) > 0) AS claiming_customers
FROM (SELECT unnest(['age_group', 'acquisition_channel', 'city']) AS dimension,
        unnest([age_group, acquisition_channel, city]) AS dimension_value, customer_code, claims
    FROM policy_records WHERE customer_code IS NOT NULL)
GROUP BY ALL"""

CUSTOMER_SUMMARIES = f"""
SELECT customer_code, count(*) AS record_count, count(DISTINCT nullif(policy_id, '')) AS policy_count, {_PREMIUMS},
    {_CLAIM_SUMS}, min(sale_day) AS first_sale, max(sale_day) AS last_sale,
    first(city ORDER BY sale_day DESC, city DESC) FILTER (city <> '' AND sale_day IS NOT NULL) AS latest_city
FROM {sql.DATED_SALES} WHERE customer_code IS NOT NULL GROUP BY customer_code"""

SEGMENT_CUBE = f"""
SELECT coalesce(nullif(concat_ws(',', if(grouping(age_group) = 0, 'age_group', NULL),
        if(grouping(acquisition_channel) = 0, 'acquisition_channel', NULL), if(grouping(city) = 0, 'city', NULL)), ''),
        'total') AS grouped_by,
    age_group, acquisition_channel, city, count(*) AS record_count, count(DISTINCT customer_code) AS customers,
    {sql.total("revenue.revenue_amt")} AS revenue_total, {_CLAIM_SUMS}
FROM {sql.DISTINCT_RECORDS} GROUP BY CUBE (age_group, acquisition_channel, city) HAVING count(*) > 0"""

MONTHLY_RETENTION = f"""
WITH visits AS {_ACTIVE_MONTHS},
shifted AS (SELECT customer_code, (active + INTERVAL 1 MONTH)::DATE AS active, true AS before FROM visits),
counts AS (
    SELECT {sql.month_of("active")} AS sale_month, count(visits.customer_code) AS active_customers,
        count(before) AS previous_customers, count(visits.customer_code) FILTER (before) AS retained_customers
    FROM visits FULL JOIN shifted USING (customer_code, active) GROUP BY 1)
SELECT *, 100 * retained_customers / nullif(previous_customers, 0) AS retention_pct,
    100 * active_customers / nullif(previous_customers, 0) AS volume_pct
FROM counts WHERE active_customers > 0"""

COHORT_ACTIVITY = f"""
WITH visits AS (SELECT *, min(active) OVER (PARTITION BY customer_code) AS joined FROM {_ACTIVE_MONTHS}),
sizes AS (SELECT joined, count(DISTINCT customer_code) AS cohort_size FROM visits GROUP BY joined)
SELECT {sql.month_of("joined")} AS cohort_month, date_diff('month', joined, active)::INTEGER AS months_since,
    count(*) AS active_customers, cohort_size, count(*) / cohort_size AS active_share
FROM visits JOIN sizes USING (joined) GROUP BY joined, active, cohort_size"""

LINKED_CUSTOMERS = """
WITH RECURSIVE holders AS (
    SELECT DISTINCT * FROM (
        SELECT customer_code, unnest([1, 2]) AS kind,
            unnest([pii_fields.pan_number, pii_fields.aadhaar_number]) AS identifier
        FROM policy_records WHERE customer_code IS NOT NULL)),
links AS (
    SELECT DISTINCT a.customer_code AS here, b.customer_code AS there
    FROM holders a JOIN holders b USING (kind, identifier) WHERE identifier NOT IN ('', 'NA')),
reach (customer_code, reached) AS (
    SELECT customer_code, customer_code FROM holders
    UNION SELECT customer_code, there FROM reach JOIN links ON here = reached)
SELECT customer_code, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY customer_code"""

MONTHLY_BOOKINGS = f"""
WITH bookings AS (
    SELECT min(sale_day) AS booked, max(revenue.revenue_amt) AS amount, list(customer_code) AS codes
    FROM {sql.DATED_SALES} WHERE revenue.revenue_id IS NOT NULL GROUP BY revenue.revenue_id)
SELECT year(booked)::INTEGER AS year, month(booked)::INTEGER AS month, count(*) AS bookings,
    {sql.total("amount")} AS total_revenue, list_unique(flatten(list(codes)))::BIGINT AS customers
FROM bookings GROUP BY ALL"""

SALES_MODE_SHARES = f"""
WITH mix AS (
    SELECT date_trunc('month', sale_day)::DATE AS sold,
        coalesce(nullif(lower(trim(sale.sales_mode, ' ')), ''), 'unknown') AS sales_mode,
        count(*) AS record_count, {_PREMIUMS}
    FROM {sql.DATED_SALES} WHERE sale_day IS NOT NULL GROUP BY 1, 2),
shares AS (SELECT *, record_count / sum(record_count) OVER (PARTITION BY sold) AS record_share FROM mix)
SELECT {sql.month_of("this.sold")} AS sale_month, this.* EXCLUDE (sold), earlier.record_share AS previous_share
FROM shares this
LEFT JOIN shares earlier ON earlier.sales_mode = this.sales_mode AND earlier.sold + INTERVAL 1 MONTH = this.sold"""

DAILY_REVENUE = f"""
WITH booked AS (SELECT {_REVENUE_DAY} AS revenue_day, revenue.revenue_amt FROM {sql.DISTINCT_RECORDS}),
calendar AS (
    SELECT unnest(generate_series(min(revenue_day), max(revenue_day), INTERVAL 1 DAY))::DATE AS revenue_day
    FROM booked),
days AS (
    SELECT revenue_day, {sql.total("revenue_amt")} AS revenue_total
    FROM calendar LEFT JOIN booked USING (revenue_day) GROUP BY revenue_day),
sums AS (
    SELECT *, (sum(revenue_total) OVER (ORDER BY revenue_day ROWS 6 PRECEDING))::BIGINT AS revenue_7d,
        (sum(revenue_total) OVER (PARTITION BY last_day(revenue_day) ORDER BY revenue_day))::BIGINT AS month_to_date
    FROM days)
SELECT this.*, if(earlier.revenue_7d > 0, this.revenue_7d / earlier.revenue_7d, NULL) AS week_ratio
FROM sums this LEFT JOIN sums earlier ON earlier.revenue_day = this.revenue_day - 7"""

BOOKING_LAGS = f"""
SELECT {sql.month_of("sale_day")} AS sale_month, count(*) AS record_count, count(days) AS booked_count,
    avg(days) AS mean_lag, list(days ORDER BY days NULLS LAST)[(count(days) + 1) // 2] AS median_lag,
    list(days ORDER BY days NULLS LAST)[(95 * count(days) + 99) // 100] AS p95_lag,
    {sql.total("sale.final_premium_amt")} - {sql.total("if(days IS NULL, 0, revenue.revenue_amt)")} AS open_premium
FROM (SELECT *, ({_REVENUE_DAY} - sale_day)::INTEGER AS days FROM {sql.DATED_SALES} WHERE sale_day IS NOT NULL)
GROUP BY 1"""

EARNED_PREMIUMS = f"""
WITH days_of_cover AS (
    SELECT written, elapsed, sale_day + elapsed::INTEGER AS day
    FROM (SELECT sale_day, sum(sale.final_premium_amt) AS written, unnest(range(365)) AS elapsed
        FROM {sql.DATED_SALES} WHERE sale_day IS NOT NULL AND sale.final_premium_amt IS NOT NULL GROUP BY sale_day))
SELECT {sql.month_of("day")} AS cover_month, {sql.total("if(elapsed = 0, written, 0)")} AS written_premium,
    sum(written) / 365 AS earned_premium,
    sum(if(day = last_day(day), written * (364 - elapsed), 0)) / 365 AS unearned_reserve
FROM days_of_cover GROUP BY 1"""

LOSS_RATIOS = f"""
SELECT policy_id, count(*) AS record_count, {_PREMIUMS}, {_CLAIM_SUMS}, claim_count / record_count AS claims_per_record,
    if(premium_total > 0, claim_total / premium_total, NULL) AS loss_ratio
FROM {sql.DISTINCT_RECORDS} GROUP BY policy_id"""

COSTLIEST_POLICIES_PER_CITY = f"""
WITH totals AS (
    SELECT city, policy_id, count(*) AS claim_count, sum(amount)::BIGINT AS claim_total
    FROM (SELECT city, policy_id, unnest(claims) AS amount FROM {sql.DISTINCT_RECORDS})
    WHERE city <> '' AND policy_id <> '' AND amount IS NOT NULL GROUP BY ALL)
SELECT city, (row_number() OVER (PARTITION BY city ORDER BY claim_total DESC, policy_id))::INTEGER AS place, policy_id,
    claim_count, claim_total,
    if(sum(claim_total) OVER in_city > 0, claim_total / sum(claim_total) OVER in_city, NULL) AS city_share
FROM totals WINDOW in_city AS (PARTITION BY city) QUALIFY place <= 5"""

EXHAUSTED_COVERAGE = f"""
WITH running AS (
    SELECT customer_code, policy_id, year(sale_day)::INTEGER AS sale_year,
        max(base_coverage_amt) OVER in_year AS coverage, sale_day AS exhausted_on,
        (sum(list_sum(claims)) OVER (in_year ORDER BY sale_day))::BIGINT AS total_then,
        (sum(list_sum(claims)) OVER in_year)::BIGINT AS year_total
    FROM {sql.DATED_SALES} WHERE customer_code IS NOT NULL AND policy_id <> '' AND sale_day IS NOT NULL
    WINDOW in_year AS (PARTITION BY customer_code, policy_id, year(sale_day)))
SELECT * FROM running WHERE coverage > 0 AND total_then > coverage
QUALIFY row_number() OVER (PARTITION BY customer_code, policy_id, sale_year ORDER BY exhausted_on) = 1"""

CLAIM_OUTLIERS = f"""
WITH claims AS (
    FROM (SELECT policy_id, sale.sale_id, customer_code, {sql.CLAIM_NO}, unnest(claims) AS claim_amount
        FROM {sql.DISTINCT_RECORDS})
    WHERE policy_id <> '' AND claim_amount > 0),
fences AS (
    SELECT policy_id, list(claim_amount ORDER BY claim_amount)[(count(*) + 3) // 4] AS q1,
        list(claim_amount ORDER BY claim_amount)[(3 * count(*) + 3) // 4] AS q3, q3 + 3 * (q3::BIGINT - q1) AS fence
    FROM claims GROUP BY policy_id HAVING count(*) >= 8)
SELECT * FROM claims JOIN fences USING (policy_id) WHERE claim_amount > fence"""

AUDIT_SAMPLE = f"""
WITH candidates AS (
    SELECT DISTINCT *, sha256('1:' || sale_id || ':' || claim_no || ':' || claim_amount) AS draw
    FROM (SELECT acquisition_channel, sale.sale_id, {sql.CLAIM_NO}, unnest(claims) AS claim_amount FROM policy_records))
SELECT acquisition_channel, (row_number() OVER (PARTITION BY acquisition_channel ORDER BY draw))::INTEGER AS place,
    sale_id, claim_no, claim_amount, draw
FROM candidates WHERE draw IS NOT NULL QUALIFY place <= 50"""

DAILY_BOOK_IN_FORCE = f"""
WITH periods AS (
    SELECT customer_code, base_coverage_amt, sale_day, coalesce(
        (SELECT min(cover_end) FROM sale_covers c WHERE c.sale_id = s.sale.sale_id AND cover_end >= sale_day),
        sale_day + 364) AS last_day
    FROM {sql.DATED_SALES} s WHERE sale_day IS NOT NULL),
days AS (SELECT *, sale_day + unnest(range(last_day - sale_day + 1))::INTEGER AS cover_day FROM periods),
book AS (SELECT cover_day, count(*) AS records, sum(base_coverage_amt) AS insured FROM days GROUP BY 1),
covered AS (SELECT DISTINCT customer_code, cover_day FROM days WHERE customer_code IS NOT NULL),
people AS (
    SELECT cover_day, count(today) AS held, count(*) FILTER (yesterday IS NULL) AS gained,
        count(*) FILTER (today IS NULL) AS lost
    FROM (SELECT *, true AS today FROM covered)
    FULL JOIN (SELECT customer_code, cover_day + 1 AS cover_day, true AS yesterday FROM covered)
        USING (customer_code, cover_day)
    GROUP BY 1),
calendar AS (SELECT min(sale_day) + unnest(range(max(last_day) - min(sale_day) + 2))::INTEGER AS cover_day FROM periods)
SELECT cover_day, coalesce(records, 0) AS records_in_force, coalesce(insured, 0)::BIGINT AS sum_insured,
    coalesce(held, 0) AS customers, coalesce(gained, 0) AS customers_gained, coalesce(lost, 0) AS customers_lost
FROM calendar LEFT JOIN book USING (cover_day) LEFT JOIN people USING (cover_day)"""
