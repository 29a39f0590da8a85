"""DuckDB SQL for the expected results of the model jobs."""

from tablecraft.jobs.inputs_sql import MEMBER_RUNS, POSTED_USAGE

MONTHLY_BILLED_USAGE = f"""
SELECT org_id, date_trunc('month', occurred_at)::DATE AS usage_month, meter_group, segment,
       count(*) AS n_rows, count(DISTINCT member_id) AS n_members,
       sum(quantity)::BIGINT AS total_quantity, sum(amount)::DECIMAL(22, 2) AS total_amount
FROM {POSTED_USAGE} LEFT JOIN orgs USING (org_id) LEFT JOIN meter_types USING (meter)
GROUP BY ALL
"""

USAGE_PER_METER_AND_STATUS = """
SELECT meter, status, count(*) AS n_rows, sum(amount)::DECIMAL(22, 2) AS total_amount
FROM usage_batches GROUP BY ALL
"""

CURRENT_MEMBER_SPEND = f"""
SELECT member_id, tier, count(usage_id) AS n_rows, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount
FROM {MEMBER_RUNS} LEFT JOIN {POSTED_USAGE} USING (member_id)
WHERE extracted_at = (SELECT max(extracted_at) FROM member_extracts)
GROUP BY ALL
"""

ROWS_PER_METER_BY_STAGE = """
SELECT 1 AS stage, meter, 'TABLE' AS table_type, count(*) AS n_rows
FROM usage_batches WHERE batch_no <= 1 GROUP BY meter
UNION ALL
SELECT 2, meter, 'VIEW', count(*) FROM usage_batches WHERE batch_no <= 3 GROUP BY meter
UNION ALL
SELECT 3, meter, 'TABLE', count(*) FROM usage_batches GROUP BY meter
"""

ORDERS_PER_NATION_AND_YEAR = """
SELECT n_name, year(o_orderdate)::INTEGER AS order_year, count(*) AS n_orders,
       count(DISTINCT o_custkey) AS n_customers, sum(o_totalprice) AS total_price
FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
WHERE o_orderdate >= '1996-01-01' AND o_orderdate < '1999-01-01' AND o_orderstatus = 'F'
GROUP BY ALL
"""

SHIFTED_TIMES = """
SELECT DISTINCT row_id,
       occurred_at + INTERVAL 1 HOUR AS next_hour,
       occurred_at - INTERVAL 1 YEAR AS last_year,
       occurred_at + INTERVAL 1 MONTH AS next_month,
       occurred_at - INTERVAL 7 DAY AS last_week,
       occurred_at + INTERVAL 90 MINUTE AS plus_90_minutes,
       occurred_at - INTERVAL 30 SECOND AS minus_30_seconds
FROM usage_batches
"""

HOURLY_POSTED_USAGE = f"""
SELECT year(occurred_at)::INTEGER AS usage_year, month(occurred_at)::INTEGER AS usage_month,
       day(occurred_at)::INTEGER AS usage_day, hour(occurred_at)::INTEGER AS usage_hour,
       count(*) AS n_rows, sum(amount)::DECIMAL(22, 2) AS total_amount
FROM {POSTED_USAGE} GROUP BY ALL
"""

STAGED_USAGE = """
SELECT DISTINCT row_id, coalesce(status, 'unknown') AS status, coalesce(quantity, 0)::BIGINT AS units,
       coalesce(amount::VARCHAR, '') AS amount_text,
       (flags & (-9223372036854775792)::BIGINT)::VARCHAR AS masked_flags,
       TIMESTAMP '2024-03-05 02:00:00' AS run_at
FROM usage_batches
WHERE usage_id IS NOT NULL AND (status IS NULL OR status IN ('pending', 'posted'))
"""
