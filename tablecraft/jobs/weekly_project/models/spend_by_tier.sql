-- A member has at most one version per run, so each usage row meets only a few.
SELECT
    CAST(:run_at AS timestamp_ntz) AS run_at,
    date(occurred_at) AS usage_day,
    tier,
    count(*) AS n_rows,
    sum(amount) AS total_amount
FROM {{ latest_usage }} AS used
LEFT JOIN {{ tier_history }} AS held
    ON used.member_id = held.member_id AND occurred_at >= valid_from AND (valid_to IS NULL OR occurred_at < valid_to)
WHERE status = 'posted'
GROUP BY usage_day, tier
