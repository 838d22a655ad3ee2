"""DuckDB reference queries that give the expected results of the data quality checks in tests."""

from pyspark.sql.types import DataType, IntegralType, StringType, StructType

from claimhouse import sql
from claimhouse.schema import RECORD_SCHEMA, field_paths

_FIELDS = field_paths(RECORD_SCHEMA)


def _field_status_sql(path: str, dtype: DataType) -> str:
    json_type = f"json_type(doc, '$.{path}')"
    value = f"(doc -> '$.{path}')"
    valid = (
        f"{json_type} = 'VARCHAR'"
        if isinstance(dtype, StringType)
        else f"{sql.cast_json(value, dtype)} IS NOT NULL"
    )
    return f"""CASE WHEN {json_type} IS NULL THEN 'missing' WHEN {json_type} = 'NULL' THEN 'null' WHEN {valid} THEN 'valid'
        ELSE 'wrong' END"""


_ANY_TYPE_MISMATCH = " OR ".join(
    f"{_field_status_sql(path, dtype)} = 'wrong'"
    for path, dtype in _FIELDS.items()
    if not isinstance(dtype, StringType)
)

LINES_WITH_STATUS = f"""
SELECT line_id, CASE WHEN doc IS NULL THEN 'rejected' WHEN {_ANY_TYPE_MISMATCH} THEN 'partial' ELSE 'clean' END AS status,
    customer_code, age, city, policy_id, sale.sale_id, sale.sale_date, sale.final_premium_amt, revenue.revenue_amt,
    claims
FROM policy_lines LEFT JOIN {sql.LINE_RECORDS} USING (line_id)"""

FILE_LAYOUTS = rf"""
SELECT file_name, layout, CASE WHEN readable THEN len(docs) WHEN layout <> 'broken' THEN len(lines) END AS record_count,
    strlen(content) AS size_bytes,
    nullif(first_value(file_name) OVER (PARTITION BY content ORDER BY landed_at, file_name), file_name) AS copy_of
FROM (
    SELECT *, CASE WHEN len(lines) = 0 THEN 'blank' WHEN readable THEN lower(kind)
        WHEN len([line FOR line IN lines IF {sql.json_type("line")} = 'OBJECT']) = len(lines) THEN 'lines'
        ELSE 'broken' END AS layout
    FROM (SELECT *, [line FOR line IN string_split(content, chr(10)) IF regexp_matches(line, '[^ \t\r]')] AS lines
        FROM {sql.JSON_FILES}))"""

FIELD_STATUS_COUNTS = f"""
WITH verdicts AS (
    SELECT unnest({list(_FIELDS)}) AS field_path,
        unnest([{", ".join(_field_status_sql(path, dtype) for path, dtype in _FIELDS.items())}]) AS verdict
    FROM {sql.OBJECT_LINES})
SELECT field_path, count(*) FILTER (verdict = 'missing') AS missing_count,
    count(*) FILTER (verdict = 'null') AS null_count, count(*) FILTER (verdict = 'wrong') AS wrong_type_count,
    count(*) FILTER (verdict = 'valid') AS valid_count
FROM (SELECT unnest({list(_FIELDS)}) AS field_path) LEFT JOIN verdicts USING (field_path)
GROUP BY field_path"""

_UNDECLARED_NESTED = " || ".join(
    f"coalesce(['{path}.' || k FOR k IN json_keys(doc, '$.{path}') IF k NOT IN {dtype.names}], [])"
    for path, dtype in _FIELDS.items()
    if isinstance(dtype, StructType)
)

UNDECLARED_KEYS = f"""
SELECT field_path, count(DISTINCT line_id) AS line_count, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM (SELECT line_id, received_at,
        unnest([k FOR k IN json_keys(doc) IF k NOT IN {RECORD_SCHEMA.names}] || {_UNDECLARED_NESTED}) AS field_path
    FROM {sql.OBJECT_LINES})
GROUP BY field_path"""

QUARANTINED_RECORDS = f"""
SELECT sale.sale_id, customer_code, policy_id, concat_ws(',',
    if(customer_code IS NULL, 'no_customer', NULL),
    if(coalesce(policy_id, '') = '', 'no_policy', NULL),
    if(sale.sale_id IS NULL, 'no_sale', NULL),
    if({sql.SALE_DAY} IS NULL, 'bad_sale_date', NULL),
    if(age < 0 OR age > 120, 'bad_age', NULL),
    if(sale.final_premium_amt < 0, 'negative_premium', NULL),
    if(len([amount FOR amount IN claims IF amount < 0]) > 0, 'negative_claim', NULL),
    if(day <> day(named) OR month <> month(named) OR year <> year(named), 'calendar_mismatch', NULL)) AS reasons
FROM (SELECT *, {sql.parse_date("date")} AS named FROM policy_records)
WHERE reasons <> ''"""


def _field_profile_sql(path: str, dtype: DataType) -> str:
    placeholder, number, text = (
        ("0", path, "NULL::VARCHAR")
        if isinstance(dtype, IntegralType)
        else ("''", "NULL", path)
    )
    return f"""
    SELECT '{path}' AS field_path, count(*) - count({path}) AS null_count,
        count(*) FILTER ({path} = {placeholder}) AS filler_count, count(DISTINCT {path}) AS distinct_count,
        min({number}::BIGINT) AS min_number, max({number}::BIGINT) AS max_number,
        max(length({text}))::INTEGER AS max_length
    FROM policy_records"""


FIELD_PROFILES = " UNION ALL ".join(
    _field_profile_sql(path, dtype)
    for path, dtype in _FIELDS.items()
    if isinstance(dtype, (IntegralType, StringType))
)


def _parse_any_date(column: str) -> str:
    slash_separated = sql.parse_date(column, r"\d{4}/\d\d?/\d\d?", "%Y/%m/%d")
    day_first = sql.parse_date(column, r"\d\d?-\d\d?-\d{4}", "%d-%m-%Y")
    return f"coalesce({sql.parse_date(column)}, {slash_separated}, {day_first})"


NORMALISED_DATES = f"""
SELECT sale.sale_id, {_parse_any_date("sale.sale_date")} AS sale_day, {_parse_any_date("revenue.revenue_date")} AS revenue_day,
    {_parse_any_date("date")} AS calendar_day,
    (len([text FOR text IN [sale.sale_date, revenue.revenue_date, date] IF text <> ''])
        - list_count([sale_day, revenue_day, calendar_day]))::INTEGER AS failed_dates
FROM policy_records"""

DUPLICATE_SALES = f"""
SELECT sale.sale_id, count(*) AS record_count, count(DISTINCT to_json(r)) AS version_count,
    concat_ws(',', {", ".join(f"if(count(DISTINCT to_json([{name}])) > 1, '{name}', NULL)" for name in RECORD_SCHEMA.names)})
        AS differing_fields
FROM policy_records r WHERE sale.sale_id IS NOT NULL
GROUP BY sale.sale_id HAVING count(*) > 1"""

_ROWS_PER_MONTH = f"SELECT {sql.month_of(sql.parse_date('sale_date'))}, count(*), {sql.total('claim_amount')}"

LAYER_TOTALS = f"""
WITH source AS (
    SELECT {sql.month_of(sql.SALE_DAY)} AS sale_month, count(*) AS source_records,
        count(*) FILTER ({sql.CLAIM_COUNT} = 0) AS claimless_records
    FROM policy_records GROUP BY 1),
bronze (sale_month, n, amount) AS ({_ROWS_PER_MONTH} FROM {sql.BRONZE_ROWS} GROUP BY 1),
silver (sale_month, n, amount) AS ({_ROWS_PER_MONTH} FROM {sql.silver_of(sql.BRONZE_ROWS)} GROUP BY 1)
SELECT source.*, coalesce(bronze.n, 0) AS bronze_rows, coalesce(silver.n, 0) AS silver_rows,
    coalesce(bronze.amount, 0) AS bronze_claim_total, coalesce(silver.amount, 0) AS silver_claim_total
FROM source LEFT JOIN bronze USING (sale_month) LEFT JOIN silver USING (sale_month)"""

ANONYMITY_GROUP_SIZES = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY age, city, acquisition_channel) AS group_size
    FROM (SELECT DISTINCT age, city, acquisition_channel, customer_code FROM policy_records
        WHERE len(claims) > 0 AND customer_code IS NOT NULL)),
exposed AS (SELECT *, min(group_size) OVER (PARTITION BY customer_code) AS smallest FROM members),
sizes AS (
    SELECT group_size, count(*) // group_size AS group_count,
        count(DISTINCT customer_code) FILTER (smallest = group_size) AS customers
    FROM exposed GROUP BY group_size)
SELECT *, sum(customers) OVER (ORDER BY group_size) / sum(customers) OVER () AS cumulative_share FROM sizes"""

ANONYMISED_CLAIMS = f"""
WITH claims AS (
    SELECT customer_code, age::BIGINT AS age, floor(age / 10)::BIGINT * 10 AS decade, city, acquisition_channel,
        year({sql.SALE_DAY})::INTEGER AS sale_year, unnest(claims) AS claim_amount
    FROM policy_records),
exact AS (
    SELECT *, count(DISTINCT customer_code) OVER (PARTITION BY age, city, acquisition_channel) < 5 AS no_age
    FROM claims),
decades AS (
    SELECT *, count(DISTINCT customer_code) OVER (PARTITION BY no_age, decade, city, acquisition_channel) < 5 AS no_city
    FROM exact),
channels AS (
    SELECT *, count(DISTINCT customer_code) OVER (PARTITION BY no_city, decade, acquisition_channel) < 5 AS no_details
    FROM decades)
SELECT CASE WHEN NOT no_age THEN age WHEN NOT no_details THEN decade END AS age, if(no_city, NULL, city) AS city,
    if(no_details, NULL, acquisition_channel) AS acquisition_channel,
    no_age::INTEGER + no_city::INTEGER + no_details::INTEGER AS coarsening, sale_year, claim_amount
FROM channels"""

DELIVERIES_PER_DAY = f"""
WITH judged AS (
    SELECT received_at::DATE AS received_day, (received_day - changed_at::DATE)::INTEGER AS delay,
        row_number() OVER (PARTITION BY changed_at, {", ".join(RECORD_SCHEMA.names)} ORDER BY received_at) = 1 AS is_first,
        EXISTS (FROM policy_feed newer WHERE newer.sale.sale_id = own.sale.sale_id
            AND newer.changed_at > own.changed_at AND newer.received_at < own.received_at) AS overtaken
    FROM policy_feed own)
SELECT received_day, count(*) AS deliveries, count(*) FILTER (NOT is_first) AS resends,
    count(*) FILTER (is_first AND delay > 3) AS late_versions,
    count(*) FILTER (is_first AND overtaken) AS overtaken_versions, max(delay) FILTER (is_first) AS longest_delay_days
FROM judged GROUP BY received_day"""

MONTHLY_RESTATEMENTS = f"""
WITH newest AS (
    FROM policy_feed WHERE sale.sale_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sale.sale_id ORDER BY {sql.NEWEST_FIRST}) = 1),
moves AS (
    SELECT sale, claims, -1 AS sign, true AS known FROM policy_records
    WHERE sale.sale_id IN (SELECT n.sale.sale_id FROM newest n)
    UNION ALL
    SELECT sale, claims, 1, coalesce(sale.sale_id IN (SELECT r.sale.sale_id FROM policy_records r), false) FROM newest)
SELECT {sql.month_of(sql.SALE_DAY)} AS sale_month, count(*) FILTER (sign < 0) AS withdrawn_records,
    count(*) FILTER (sign > 0 AND known) AS corrected_sales, count(*) FILTER (NOT known) AS new_sales,
    {sql.total("sign * sale.final_premium_amt::BIGINT")} AS premium_change,
    {sql.total("sign * list_sum(claims)")} AS claim_change
FROM moves GROUP BY 1"""

STABILITY_INDEXES = """
WITH sides AS (
    SELECT strftime(received_at, '%Y-%m') AS side, * FROM policy_feed
    UNION ALL BY NAME SELECT 'history' AS side, * FROM policy_records),
amounts AS (
    SELECT side, 'final_premium_amt' AS field, sale.final_premium_amt AS amount FROM sides
    UNION ALL SELECT side, 'claim_amount', unnest(claims) FROM sides),
cuts AS (
    SELECT field, [ascending[(i * len(ascending) + 9) // 10] FOR i IN range(1, 10)] AS cuts
    FROM (SELECT field, list(amount ORDER BY amount) AS ascending FROM amounts
        WHERE side = 'history' AND amount IS NOT NULL GROUP BY 1)),
buckets AS (
    SELECT side, field, if(amount IS NULL, NULL, coalesce(len([c FOR c IN cuts IF c < amount]), 0)::VARCHAR) AS bucket
    FROM amounts LEFT JOIN cuts USING (field)
    UNION ALL SELECT side, unnest(['age_group', 'acquisition_channel', 'city']),
        unnest([age_group, acquisition_channel, city]) FROM sides),
sizes AS (SELECT side, field, count(*) AS value_count FROM buckets GROUP BY ALL),
shares AS (
    SELECT m.side, field, m.value_count, greatest(count(*) FILTER (b.side = m.side) / m.value_count, 0.0001) AS a,
        greatest(count(*) FILTER (b.side = 'history') / any_value(h.value_count), 0.0001) AS b
    FROM sizes m JOIN buckets b USING (field) LEFT JOIN (FROM sizes WHERE side = 'history') h USING (field)
    WHERE m.side <> 'history' GROUP BY m.side, field, m.value_count, bucket)
SELECT side AS arrival_month, field, value_count, sum((a - b) * ln(a / b)) AS stability_index
FROM shares GROUP BY ALL"""
