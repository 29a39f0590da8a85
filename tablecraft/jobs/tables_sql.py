"""DuckDB reference queries for the table jobs whose results do not depend on physical file layout."""

MEMBER_ARCHIVE = """
SELECT row_id, member_id, org_id, full_name, tier, balance, tags, address FROM member_extracts
"""

CLEANED_USAGE = """
SELECT DISTINCT row_id, usage_id, org_id, status, occurred_at, amount
FROM usage_batches LEFT JOIN orgs USING (org_id)
WHERE status IS DISTINCT FROM 'voided' AND closed_at IS NULL
"""

USAGE_PER_PARTITION = """
SELECT year(occurred_at)::INTEGER AS usage_year, month(occurred_at)::VARCHAR AS usage_month,
       nullif(meter, '') AS meter, count(*) AS n_rows, sum(amount)::DECIMAL(22, 2) AS total_amount
FROM usage_batches GROUP BY 1, 2, 3
"""

ORDER_TOTALS = """
SELECT o_orderkey, o_custkey, count(l_orderkey) AS n_lines,
       sum(l_extendedprice * (1 - l_discount)) AS revenue, max(l_shipdate) AS last_shipped
FROM orders LEFT JOIN lineitem ON o_orderkey = l_orderkey
GROUP BY ALL
"""

BILLED_USAGE_METADATA = """
SELECT 'rows' AS item, count(DISTINCT usage_id)::VARCHAR AS item_value FROM usage_batches
UNION ALL
VALUES ('property:grade', 'gold'), ('property:steward', 'billing''s desk'), ('lifecycle', '3'),
       ('comment', 'Usage, as billed'), ('comment:amount', 'Net; may be negative'), ('comment:org_id', NULL)
"""

BATCH_TABLES_AFTER_EXPIRY = """
WITH batches AS (
    SELECT batch_no, CASE batch_no WHEN 1 THEN NULL WHEN 2 THEN 1 ELSE 3 END AS lifecycle_days,
           max(loaded_at) AS last_written_at, count(*) AS n_rows
    FROM usage_batches GROUP BY batch_no
)
SELECT batch_no, lifecycle_days, last_written_at,
       coalesce(last_written_at + to_days(lifecycle_days) < '2024-03-05', false) AS dropped,
       if(dropped, 0, n_rows) AS rows_left
FROM batches
"""

READING_DAYS_AFTER_EXPIRY = """
WITH loads AS (
    SELECT nullif(ds, '') AS ds, delivered_at, count(*) AS n_rows FROM daily_readings GROUP BY 1, 2
)
SELECT ds, max(delivered_at) AS last_written_at,
       last_written_at + INTERVAL 336 HOURS < '2024-03-05' AS dropped,
       if(dropped, 0, arg_max(n_rows, delivered_at)) AS rows_left
FROM loads GROUP BY ds
"""
