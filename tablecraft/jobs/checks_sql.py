"""DuckDB reference queries for the data quality jobs."""

from tablecraft.jobs.inputs_sql import POSTED_USAGE, STATUS_LIST


def _is_orphan_sql(column: str, parent_table: str) -> str:
    parent_keys_sql = f"SELECT {column} FROM {parent_table} WHERE {column} IS NOT NULL"
    return f"{column} IS NOT NULL AND {column} NOT IN ({parent_keys_sql})"


def _duplicate_count_sql(column: str) -> str:
    duplicates_sql = f"SELECT {column} FROM usage_batches GROUP BY {column} HAVING count({column}) > 1"
    return f"(SELECT count(*) FROM ({duplicates_sql}))"


USAGE_TEST_RESULTS = f"""
WITH counts AS (
    SELECT count(*) FILTER (row_id IS NULL) AS row_id_not_null,
           count(*) FILTER (usage_id IS NULL) AS usage_id_not_null,
           count(*) FILTER (occurred_at IS NULL) AS occurred_at_not_null,
           {_duplicate_count_sql("row_id")} AS row_id_unique,
           {_duplicate_count_sql("usage_id")} AS usage_id_unique,
           count(DISTINCT status) FILTER (status NOT IN {STATUS_LIST}) AS status_accepted,
           count(*) FILTER ({_is_orphan_sql("org_id", "orgs")}) AS org_id_known,
           count(*) FILTER ({_is_orphan_sql("meter", "meter_types")}) AS meter_known,
           count(*) FILTER (occurred_at > loaded_at) AS not_after_load
    FROM usage_batches
)
SELECT *, if(n_failures = 0, 'pass', 'fail') AS status
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME test_name VALUE n_failures)
"""

MISSING_REQUIRED_VALUES = " UNION ALL ".join(
    f"SELECT '{column}' AS column_name, row_id, batch_no FROM usage_batches WHERE {column} IS NULL"
    for column in ("usage_id", "org_id", "meter", "occurred_at", "amount")
)

DUPLICATE_ORDER_LINES = """
SELECT l_orderkey, l_linenumber, count(*) AS n_rows
FROM lineitem WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL
GROUP BY ALL HAVING n_rows > 1
"""

UNACCEPTED_VALUES = f"""
SELECT 'status' AS column_name, status AS bad_value, count(*) AS n_rows
FROM usage_batches WHERE status NOT IN {STATUS_LIST} GROUP BY status
UNION ALL
SELECT 'channel', channel, count(*)
FROM usage_batches WHERE channel NOT IN ('api', 'console', 'agent') GROUP BY channel
"""

ORPHANED_USAGE = f"""
SELECT 'org_id' AS column_name, row_id, org_id AS missing_id
FROM usage_batches WHERE {_is_orphan_sql("org_id", "orgs")}
UNION ALL
SELECT 'member_id', row_id, member_id FROM usage_batches WHERE {_is_orphan_sql("member_id", "member_extracts")}
UNION ALL
SELECT 'lease_id', row_id, lease_id FROM usage_batches WHERE {_is_orphan_sql("lease_id", "lease_history")}
"""

BUSINESS_RULE_VIOLATIONS = f"""
WITH posted AS {POSTED_USAGE}
SELECT 'negative_amount' AS test_name, usage_id, row_id FROM posted WHERE amount < 0
UNION ALL
SELECT 'negative_quantity', usage_id, row_id FROM posted WHERE quantity < 0
UNION ALL
SELECT 'after_closing', usage_id, row_id FROM posted JOIN orgs USING (org_id) WHERE occurred_at > closed_at
"""

LAST_EXTRACT_DIFFERENCES = """
SELECT member_id, full_name, tier, balance, tags,
       count(*) FILTER (age = 2) AS n_left, count(*) FILTER (age = 1) AS n_right
FROM (SELECT *, dense_rank() OVER (ORDER BY extracted_at DESC) AS age FROM member_extracts)
GROUP BY ALL HAVING n_left != n_right
"""

RESTATED_ROW_COUNTS = """
SELECT *, n_rows = expected_rows AS passed
FROM (
    SELECT ds, site, delivered_at, count(*) AS n_rows,
           lag(count(*)) OVER (PARTITION BY ds, site ORDER BY delivered_at) AS expected_rows
    FROM daily_readings GROUP BY ds, site, delivered_at
)
WHERE expected_rows IS NOT NULL
"""

MEMBER_KEY_VIOLATIONS = """
SELECT extracted_at, member_id,
       CASE WHEN member_id IS NULL THEN 'null_key' WHEN n_variants > 1 THEN 'conflict' ELSE 'repeat' END
           AS problem,
       n_rows, n_variants
FROM (
    SELECT extracted_at, member_id, sum(copies)::BIGINT AS n_rows, count(*) AS n_variants
    FROM (
        SELECT extracted_at, member_id, org_id, full_name, tier, balance, updated_at, count(*) AS copies
        FROM member_extracts GROUP BY ALL
    )
    GROUP BY ALL
)
WHERE member_id IS NULL OR n_rows > 1
"""

FEED_FRESHNESS = """
SELECT org_id, max(loaded_at) AS last_loaded_at,
       CASE
           WHEN last_loaded_at IS NULL OR last_loaded_at < '2024-03-01 02:00:00' THEN 'error'
           WHEN last_loaded_at < '2024-03-03 02:00:00' THEN 'warn'
           ELSE 'pass'
       END AS status
FROM orgs LEFT JOIN usage_batches USING (org_id)
WHERE closed_at IS NULL
GROUP BY org_id
"""
