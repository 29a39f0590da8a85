"""DuckDB SQL for the expected results of the history jobs."""

from tablecraft.jobs.inputs_sql import scd_id_sql

_DISTINCT_VERSIONS = "(SELECT DISTINCT * FROM lease_history)"
_VERSION_WINDOW = (
    "(PARTITION BY lease_id, valid_from IS NULL ORDER BY valid_from, scd_id)"
)


def _valid_at_sql(time_expr: str) -> str:
    return f"valid_from <= {time_expr} AND coalesce(valid_to, 'infinity') > {time_expr}"


CURRENT_LEASE_VERSIONS = f"""
SELECT lease_id, scd_id, plan_code, seats, monthly_fee, valid_from,
       count(*) OVER (PARTITION BY lease_id) AS n_open
FROM {_DISTINCT_VERSIONS} WHERE valid_to IS NULL
QUALIFY row_number() OVER (PARTITION BY lease_id ORDER BY valid_from DESC NULLS LAST, scd_id DESC) = 1
"""

LEASES_AT_REPORTING_TIMES = f"""
SELECT as_of, lease_id, scd_id, plan_code, seats, monthly_fee
FROM (SELECT unnest(['2023-01-01', '2023-07-01', '2024-01-01', '2024-03-01']::TIMESTAMP[]) AS as_of)
JOIN lease_history ON {_valid_at_sql("as_of")}
QUALIFY row_number() OVER (PARTITION BY as_of, lease_id ORDER BY valid_from DESC, scd_id DESC) = 1
"""

USAGE_WITH_LEASE_VERSIONS = f"""
SELECT row_id, usage.lease_id, occurred_at, scd_id, plan_code, monthly_fee
FROM usage_batches AS usage
LEFT JOIN lease_history AS history ON usage.lease_id = history.lease_id AND {_valid_at_sql("occurred_at")}
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY valid_from DESC, scd_id DESC) = 1
"""

LEASE_HISTORY_ISSUES = f"""
SELECT * FROM (
    SELECT scd_id, unnest([
        if(valid_from IS NULL, 'no_start', NULL),
        if(valid_to <= valid_from, 'not_positive', NULL),
        if(next_from IS NOT NULL AND valid_to IS NULL, 'unclosed', NULL),
        if(valid_to > next_from, 'overlap', NULL),
        if(valid_to < next_from, 'gap', NULL),
        if(scd_id != {scd_id_sql("lease_id", "valid_from")}, 'bad_id', NULL)
    ]) AS issue, lease_id
    FROM (SELECT *, lead(valid_from) OVER {_VERSION_WINDOW} AS next_from FROM {_DISTINCT_VERSIONS})
)
WHERE issue IS NOT NULL
"""

DAILY_PLAN_TOTALS = f"""
SELECT midnight::DATE AS as_of_day, plan_code, count(*) AS n_versions,
       sum(coalesce(seats, 0))::BIGINT AS total_seats,
       sum(coalesce(monthly_fee, 0))::DECIMAL(22, 2) AS total_fee
FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2024-03-04', INTERVAL 1 DAY) AS days(midnight)
JOIN {_DISTINCT_VERSIONS} ON {_valid_at_sql("midnight")}
GROUP BY ALL
"""

LEASE_COLUMN_CHANGES = f"""
SELECT scd_id, column_name, lease_id, valid_from AS changed_at,
       lag(value) OVER by_column AS old_value, value AS new_value
FROM (
    SELECT *, unnest(['plan_code', 'seats', 'monthly_fee']) AS column_name,
           unnest([plan_code, seats::VARCHAR, monthly_fee::VARCHAR]) AS value
    FROM {_DISTINCT_VERSIONS} WHERE valid_from IS NOT NULL
)
WINDOW by_column AS (PARTITION BY lease_id, column_name ORDER BY valid_from, scd_id)
QUALIFY row_number() OVER by_column > 1 AND old_value IS DISTINCT FROM new_value
"""

COMPACT_LEASE_HISTORY = f"""
WITH linked AS (
    SELECT *, valid_from IS NULL
        OR row(valid_from, org_id, plan_code, seats, monthly_fee) IS DISTINCT FROM
           lag(row(valid_to, org_id, plan_code, seats, monthly_fee)) OVER {_VERSION_WINDOW} AS starts_chain
    FROM {_DISTINCT_VERSIONS}
),
chained AS (SELECT *, count(*) FILTER (starts_chain) OVER {_VERSION_WINDOW} AS chain FROM linked)
SELECT scd_id, lease_id, org_id, plan_code, seats, monthly_fee, valid_from,
       last_value(valid_to) OVER whole_chain AS valid_to, count(*) OVER whole_chain AS n_versions
FROM chained
WINDOW whole_chain AS (
    PARTITION BY lease_id, valid_from IS NULL, chain ORDER BY valid_from, scd_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY starts_chain
"""

USAGE_HISTORY = f"""
SELECT {scd_id_sql("usage_id", "loaded_at")} AS scd_id, usage_id, status, amount, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY usage_id ORDER BY loaded_at) AS valid_to
FROM (
    SELECT * FROM usage_batches WHERE usage_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY usage_id, loaded_at ORDER BY row_id DESC) = 1
)
"""
