"""DuckDB SQL for the expected results of the usage and billing projects."""

from tablecraft.jobs.inputs_sql import LATEST_USAGE, POSTED_USAGE
from tablecraft.jobs.seeds_sql import CONTACTS

USAGE_PROJECT_OUTCOMES = f"""
WITH sizes AS (
    SELECT (SELECT count(*) FROM {CONTACTS} WHERE revision = 1) AS contacts,
           (SELECT count(*) FROM {LATEST_USAGE}) AS latest,
           (SELECT count(*) FROM {POSTED_USAGE}) AS posted,
           count(*) AS totals,
           count(org_id) FILTER (org_id NOT IN (SELECT org_id FROM orgs)) AS unknown
    FROM (SELECT DISTINCT org_id FROM {POSTED_USAGE})
)
SELECT unnest([
    ('contacts', 'seed', 'success', contacts),
    ('contact_history', 'snapshot', 'success', contacts),
    ('latest_usage', 'incremental', 'success', latest),
    ('posted_usage', 'view', 'success', posted),
    ('org_totals', 'table', 'success', totals),
    ('usage_id_unique', 'test', 'pass', 0),
    ('org_known', 'test', if(unknown = 0, 'pass', 'fail'), unknown),
    ('org_report', 'table', if(unknown = 0, 'success', 'skipped'), if(unknown = 0, totals, NULL))
]::STRUCT(node VARCHAR, kind VARCHAR, status VARCHAR, n_rows BIGINT)[], recursive := true)
FROM sizes
"""

_POSTED_USAGE = """
SELECT * FROM (
    SELECT * FROM usage_batches WHERE usage_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY usage_id ORDER BY batch_no DESC, row_id DESC) = 1
) WHERE status = 'posted'
"""

BILLING_INVOICES = f"""
SELECT org_id, org_name, count(*) AS n_rows, CAST(sum(amount) AS DECIMAL(22, 2)) AS total_amount
FROM ({_POSTED_USAGE}) JOIN orgs USING (org_id) GROUP BY ALL
"""

BILLING_MEMBER_HISTORY = """
WITH members AS (
    SELECT * FROM member_extracts WHERE member_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY extracted_at, member_id ORDER BY row_id DESC) = 1
), oldest AS (
    FROM members WHERE extracted_at = (SELECT min(extracted_at) FROM member_extracts)
), newest AS (
    FROM members WHERE extracted_at = (SELECT max(extracted_at) FROM member_extracts)
)
SELECT member_id, oldest.tier, oldest.updated_at AS valid_from, CASE
    WHEN newest.row_id IS NULL THEN TIMESTAMP '2024-03-05 02:00:00'
    WHEN newest.updated_at > oldest.updated_at THEN newest.updated_at
END AS valid_to
FROM oldest LEFT JOIN newest USING (member_id)
UNION ALL
SELECT member_id, newest.tier, newest.updated_at, NULL
FROM newest LEFT JOIN oldest USING (member_id) WHERE oldest.row_id IS NULL OR newest.updated_at > oldest.updated_at
"""

BILLING_TIER_SPEND = f"""
SELECT tier, count(DISTINCT member_id) AS n_members, CAST(sum(amount) AS DECIMAL(32, 2)) AS total_amount
FROM ({BILLING_MEMBER_HISTORY}) JOIN ({_POSTED_USAGE}) USING (member_id) WHERE valid_to IS NULL GROUP BY tier
"""
