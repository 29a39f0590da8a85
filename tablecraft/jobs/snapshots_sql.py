"""DuckDB SQL for the expected results of the snapshot jobs."""

from tablecraft.jobs.inputs_sql import (
    MEMBER_RUNS,
    MEMBER_VERSIONS,
    scd_id_sql,
    check_snapshot_sql,
)

_NIGHTLY_RUN_TIME = "TIMESTAMP '2024-03-05 02:00:00'"

MEMBER_HISTORY_BY_TIME = f"""
SELECT {scd_id_sql("member_id", "valid_from")} AS scd_id, member_id, org_id, full_name, tier,
       balance, updated_at, valid_from AS scd_updated_at, valid_from, valid_to
FROM {MEMBER_VERSIONS}
"""

MEMBER_HISTORY_BY_NAME_AND_TIER = f"""
SELECT {scd_id_sql("member_id", "valid_from")} AS scd_id, member_id, full_name, tier, balance,
       valid_from, valid_to
FROM {check_snapshot_sql(MEMBER_RUNS, "member_id", "extracted_at", "full_name, tier")}
"""

_ALL_COLUMNS = "org_id, full_name, tier, balance, updated_at, last_initial"
_MEMBER_RUNS_WITH_LATE_INITIAL = f"(SELECT * REPLACE (if(run >= 3, last_initial, NULL) AS last_initial) FROM {MEMBER_RUNS})"

MEMBER_HISTORY_BY_ALL_COLUMNS = f"""
SELECT member_id, {_ALL_COLUMNS}, valid_from, valid_to
FROM {check_snapshot_sql(_MEMBER_RUNS_WITH_LATE_INITIAL, "member_id", "extracted_at", _ALL_COLUMNS)}
"""

MEMBER_HISTORY_WITH_DELETES = f"""
WITH RECURSIVE source AS {MEMBER_RUNS},
runs AS (SELECT DISTINCT extracted_at, dense_rank() OVER (ORDER BY extracted_at) AS run FROM member_extracts),
steps(member_id, run, open_run, open_from, starts, closed_run, closed_at) AS (
    SELECT DISTINCT member_id, 0::BIGINT, NULL::BIGINT, NULL::TIMESTAMP, []::VARCHAR[],
           NULL::BIGINT, NULL::TIMESTAMP
    FROM source
    UNION ALL
    SELECT member_id, run,
           CASE WHEN opens THEN run WHEN NOT closes THEN open_run END,
           CASE WHEN opens THEN updated_at WHEN NOT closes THEN open_from END,
           if(opens, list_append(starts, start), starts),
           if(closes, open_run, NULL),
           if(present, updated_at, extracted_at)
    FROM (
        SELECT steps.member_id, runs.run, runs.extracted_at, open_run, open_from, starts, updated_at,
               source.member_id IS NOT NULL AS present,
               coalesce(updated_at::VARCHAR, '') AS start,
               open_run IS NOT NULL AND (NOT present OR coalesce(updated_at > open_from, false)) AS closes,
               present AND (open_run IS NULL OR closes) AND NOT list_contains(starts, start) AS opens
        FROM steps
        JOIN runs ON runs.run = steps.run + 1
        LEFT JOIN source ON source.member_id = steps.member_id AND source.run = runs.run
    )
)
SELECT source.member_id, full_name, tier, balance, updated_at AS valid_from, ending.closed_at AS valid_to
FROM steps AS opening
JOIN source ON source.member_id = opening.member_id AND source.run = opening.run
LEFT JOIN steps AS ending ON ending.member_id = opening.member_id AND ending.closed_run = opening.run
WHERE opening.open_run = opening.run
"""

MEMBER_HISTORY_BY_YEAR = f"""
SELECT member_id, full_name, tier, valid_from, valid_to, year(updated_at)::INTEGER AS updated_year
FROM {MEMBER_VERSIONS}
"""

MEMBER_HISTORY_WITH_CHANGING_COLUMNS = f"""
SELECT member_id, full_name, if(run <= 4, tier, NULL) AS tier,
       if(run >= 3, last_initial, NULL) AS last_initial, valid_from, valid_to
FROM {MEMBER_VERSIONS}
"""

_READINGS = """(
    SELECT * FROM daily_readings
    WHERE ds IS NOT NULL AND site IS NOT NULL AND org_id IS NOT NULL AND meter IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ds, site, org_id, meter, delivered_at ORDER BY row_id DESC) = 1
)"""
_ESCAPED_READING_KEY = r"""array_to_string(list_transform(
    [ds, site, org_id::VARCHAR, meter], lambda part: replace(replace(part, '\', '\\'), '|', '\|')
), '|')"""

READING_HISTORY = f"""
SELECT ds, site, org_id, meter, units, valid_from, valid_to,
       {scd_id_sql(_ESCAPED_READING_KEY, "valid_from")} AS scd_id
FROM {check_snapshot_sql(_READINGS, "ds, site, org_id, meter", "delivered_at", "units")}
"""

_PREFS_BY_SETTING = f"""(
    SELECT * REPLACE (list_transform(
        list_sort(list_distinct(list_transform(prefs, lambda entry: entry.setting))),
        lambda name: list_filter(prefs, lambda entry: entry.setting = name)[-1]
    ) AS prefs)
    FROM {MEMBER_RUNS}
)"""

MEMBER_HISTORY_OF_NESTED_COLUMNS = f"""
SELECT member_id, tags, address, prefs, valid_from, valid_to
FROM {check_snapshot_sql(_PREFS_BY_SETTING, "member_id", "extracted_at", "tags, address, prefs")}
"""

_NEW_LEASE_VERSIONS = f"""(
    SELECT {scd_id_sql("lease_id", "updated_at")} AS scd_id, *
    FROM lease_source AS source
    WHERE lease_id NOT IN (SELECT lease_id FROM lease_history WHERE valid_to IS NULL)
       OR updated_at > (
           SELECT min(valid_from) FROM lease_history WHERE lease_id = source.lease_id AND valid_to IS NULL
       )
)"""

LEASE_HISTORY_AFTER_NEXT_RUN = f"""
SELECT scd_id, old.lease_id, old.org_id, old.plan_code, old.seats, old.monthly_fee, old.updated_at,
       NULL::BOOLEAN AS auto_renew, scd_updated_at, valid_from,
       CASE
           WHEN valid_to IS NOT NULL THEN valid_to
           WHEN source.lease_id IS NULL THEN {_NIGHTLY_RUN_TIME}
           WHEN source.updated_at > valid_from THEN source.updated_at
       END AS valid_to
FROM lease_history AS old
LEFT JOIN lease_source AS source ON source.lease_id = old.lease_id
UNION ALL
SELECT *, updated_at, updated_at, NULL FROM {_NEW_LEASE_VERSIONS} ANTI JOIN lease_history USING (scd_id)
"""

LEASE_CHANGE_SET = f"""
SELECT 'insert' AS change_type, scd_id, lease_id, plan_code, seats,
       updated_at AS scd_updated_at, updated_at AS valid_from, NULL::TIMESTAMP AS valid_to
FROM {_NEW_LEASE_VERSIONS}
UNION
SELECT 'update', scd_id, lease_id, source.plan_code, source.seats,
       source.updated_at, source.updated_at, source.updated_at
FROM lease_history JOIN lease_source AS source USING (lease_id)
WHERE valid_to IS NULL AND source.updated_at > valid_from
UNION
SELECT 'delete', scd_id, NULL, NULL, NULL, {_NIGHTLY_RUN_TIME}, {_NIGHTLY_RUN_TIME}, {_NIGHTLY_RUN_TIME}
FROM lease_history ANTI JOIN lease_source USING (lease_id)
WHERE valid_to IS NULL
"""

FIRST_MEMBER_VERSIONS = f"""
SELECT org_id, member_id, full_name, updated_at, updated_at AS scd_updated_at,
       updated_at AS valid_from, NULL::TIMESTAMP AS valid_to,
       {scd_id_sql("org_id || '-' || member_id", "updated_at")} AS scd_id
FROM member_extracts
WHERE extracted_at = (SELECT min(extracted_at) FROM member_extracts)
"""

MISSED_MEMBER_CHANGES = f"""
WITH members AS {MEMBER_RUNS}
SELECT new.member_id, new.extracted_at,
       CASE
           WHEN new.updated_at = old.updated_at THEN 'same_time'
           WHEN new.updated_at < old.updated_at THEN 'earlier_time'
           ELSE 'null_time'
       END AS reason,
       concat_ws(
           ',',
           if(new.org_id IS DISTINCT FROM old.org_id, 'org_id', NULL),
           if(new.full_name IS DISTINCT FROM old.full_name, 'full_name', NULL),
           if(new.tier IS DISTINCT FROM old.tier, 'tier', NULL),
           if(new.balance IS DISTINCT FROM old.balance, 'balance', NULL)
       ) AS changed_columns
FROM members AS new
ASOF JOIN members AS old ON new.member_id = old.member_id AND new.run > old.run
WHERE changed_columns != '' AND NOT coalesce(new.updated_at > old.updated_at, false)
"""

WEEKLY_USER_ACTIVITY = f"""
SELECT {scd_id_sql("user_id", "ts")} AS scd_id, user_id, event_id, event_type, value,
       ts AS valid_from, lead(ts) OVER (PARTITION BY user_id ORDER BY ts) AS valid_to
FROM (
    SELECT * FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, date_trunc('week', ts)
        ORDER BY ts DESC, event_id DESC, event_type DESC NULLS LAST, value DESC NULLS LAST
    ) = 1
)
"""
