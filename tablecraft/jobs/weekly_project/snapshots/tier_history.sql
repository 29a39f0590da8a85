SELECT member_id, max_by(tier, row_id) AS tier
FROM {{ member_extracts }}
WHERE extracted_at = :run_at AND member_id IS NOT NULL
GROUP BY member_id
