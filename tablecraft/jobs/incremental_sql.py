"""DuckDB SQL for the expected results of the incremental jobs."""

from tablecraft.jobs.inputs_sql import (
    LATEST_USAGE,
    NUMBERED_BATCHES,
    POSTED_USAGE,
    STATUS_LIST,
)

APPENDED_USAGE = f"""
SELECT row_id, batch_no, usage_id, org_id, occurred_at, amount, if(run < 4, note, NULL) AS note
FROM {NUMBERED_BATCHES}
"""

CURRENT_READINGS = """
SELECT * FROM (
    SELECT row_id, delivered_at, org_id, meter, units, nullif(ds, '') AS ds, nullif(site, '') AS site
    FROM daily_readings
)
QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY ds, site)
"""

MERGED_USAGE = f"""
SELECT usage_id, row_id, batch_no, org_id, status, occurred_at, amount, meter, quantity, note
FROM {LATEST_USAGE}
"""

MERGED_READINGS = """
SELECT ds, site, org_id, meter, row_id, delivered_at, units
FROM daily_readings
WHERE ds IS NOT NULL AND site IS NOT NULL AND org_id IS NOT NULL AND meter IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ds, site, org_id, meter ORDER BY delivered_at DESC, row_id DESC
) = 1
"""

MERGED_USAGE_BY_DAY = f"""
SELECT usage_id, row_id, org_id, occurred_at, amount, occurred_at::DATE AS usage_day
FROM {LATEST_USAGE}
"""

# Every row past the watermark is loaded, so the watermark is the maximum timestamp of all earlier batches.
_WATERMARK_FLAGGED_USAGE = f"""(
    SELECT *, coalesce(run = 1 OR occurred_at > coalesce(mark, '-infinity'), false) AS admitted
    FROM {NUMBERED_BATCHES}
    JOIN (
        SELECT batch_no, max(max(occurred_at)) OVER (
            ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS mark
        FROM usage_batches GROUP BY batch_no
    ) USING (batch_no)
)"""

USAGE_AFTER_WATERMARK = f"""
SELECT row_id, batch_no, usage_id, occurred_at, amount FROM {_WATERMARK_FLAGGED_USAGE} WHERE admitted
"""

ROWS_AROUND_FULL_REFRESH = f"""
SELECT occurred_at::DATE AS usage_day, count(*) FILTER (admitted) AS rows_before, count(*) AS rows_after
FROM {_WATERMARK_FLAGGED_USAGE} GROUP BY ALL
"""

# Each recursive step carries the full table forward, plus a null-key sentinel row so it is never empty.
USAGE_MERGED_WITH_LOOKBACK = f"""
WITH RECURSIVE batches AS {NUMBERED_BATCHES},
stored(step, usage_id, row_id, batch_no, occurred_at) AS (
    SELECT 0::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::INTEGER, NULL::TIMESTAMP
    UNION ALL
    (
        WITH next AS (
            SELECT step + 1 AS run, max(occurred_at) - INTERVAL 72 HOURS AS cut_off
            FROM stored GROUP BY step
        )
        SELECT * FROM (
            SELECT step + 1 AS run, usage_id, row_id, batch_no, occurred_at FROM stored
            UNION ALL
            SELECT run, usage_id, row_id, batch_no, occurred_at
            FROM batches JOIN next USING (run)
            WHERE usage_id IS NOT NULL AND (run = 1 OR occurred_at >= coalesce(cut_off, '-infinity'))
        )
        WHERE run <= (SELECT max(run) FROM batches)
        QUALIFY row_number() OVER (PARTITION BY usage_id ORDER BY batch_no DESC, row_id DESC) = 1
    )
)
SELECT DISTINCT usage_id, row_id, batch_no, org_id, status, occurred_at, amount
FROM batches
WHERE row_id IN (SELECT row_id FROM stored WHERE step = (SELECT max(run) FROM batches))
"""

MERGED_USAGE_WITH_CHANNEL = f"""
SELECT usage_id, row_id, batch_no, amount, if(batch_no >= 4, channel, NULL) AS channel
FROM {LATEST_USAGE}
"""

DAILY_POSTED_USAGE = f"""
SELECT occurred_at::DATE AS usage_day, org_id, count(*) AS n_rows,
       count(DISTINCT member_id) AS n_members, sum(amount)::DECIMAL(22, 2) AS total_amount
FROM {POSTED_USAGE} GROUP BY ALL
"""

ROW_OUTCOMES = f"""
WITH judged AS (
    SELECT DISTINCT row_id, batch_no, usage_id,
           CASE
               WHEN usage_id IS NULL THEN 'null_key'
               WHEN occurred_at IS NULL THEN 'null_time'
               WHEN status NOT IN {STATUS_LIST} THEN 'bad_status'
               WHEN org_id IS NOT NULL AND org_id NOT IN (SELECT org_id FROM orgs) THEN 'unknown_org'
           END AS reason
    FROM usage_batches
)
SELECT row_id, batch_no, usage_id,
       coalesce(reason, if(row_number() OVER newest_first = 1, 'loaded', 'superseded')) AS outcome
FROM judged
WINDOW newest_first AS (PARTITION BY usage_id, reason ORDER BY batch_no DESC, row_id DESC)
"""
