WITH spend AS (
    SELECT member_id, sum(amount) AS amount
    FROM {{ latest_usage }}
    WHERE status = :billed_status
    GROUP BY member_id
)
SELECT tier, count(*) AS n_members, sum(amount) AS total_amount
FROM {{ member_history }}
JOIN spend USING (member_id)
WHERE valid_to IS NULL
GROUP BY tier
