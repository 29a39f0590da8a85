"""DuckDB SQL for the expected final tables of the streaming jobs."""

from tablecraft.jobs.inputs_sql import LATEST_USAGE, MEMBER_VERSIONS, STATUS_LIST

LANDED_USAGE = """
SELECT DISTINCT row_id, usage_id, org_id, occurred_at, amount, occurred_at::DATE AS usage_day
FROM usage_batches
"""

MERGED_USAGE = (
    f"SELECT usage_id, row_id, batch_no, org_id, status, amount FROM {LATEST_USAGE}"
)

MEMBER_HISTORY = f"""
SELECT member_id, full_name, tier, balance, valid_from, valid_to FROM {MEMBER_VERSIONS}
"""

HOURLY_FAILURES = f"""
SELECT date_trunc('hour', loaded_at) AS load_hour, count(*) AS n_rows,
       count(*) FILTER (usage_id IS NULL) AS n_null_key,
       count(*) FILTER (status NOT IN {STATUS_LIST}) AS n_bad_status,
       count(org_id) FILTER (org_id NOT IN (SELECT org_id FROM orgs)) AS n_unknown_org,
       count(*) FILTER (occurred_at < loaded_at - INTERVAL 24 HOURS) AS n_late
FROM usage_batches GROUP BY load_hour
"""
