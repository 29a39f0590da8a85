"""DuckDB reference queries for the recovery drills, whose results must match those of uninterrupted loads."""

from tablecraft.jobs.inputs_sql import MEMBER_VERSIONS

MEMBER_HISTORY = (
    f"SELECT member_id, tier, balance, valid_from, valid_to FROM {MEMBER_VERSIONS}"
)

TOTALS_PER_BATCH_AND_ORG = """
SELECT batch_no, org_id, count(*) AS n_rows, sum(amount)::DECIMAL(22, 2) AS total_amount
FROM usage_batches GROUP BY ALL
"""
