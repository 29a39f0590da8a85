WITH billed AS (
    SELECT org_id, count(*) AS n_rows, sum(amount) AS total_amount
    FROM {{ latest_usage }}
    WHERE status = :billed_status
    GROUP BY org_id
)
SELECT org_id, org_name, n_rows, total_amount
FROM billed
JOIN {{ orgs }} USING (org_id)
