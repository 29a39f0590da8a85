-- The last row of each member in the newest extract up to the variable extracted_by.
SELECT member_id, latest.*
FROM (
    SELECT member_id, max_by(struct(org_id, tier, updated_at), row_id) AS latest
    FROM {{ member_extracts }}
    WHERE member_id IS NOT NULL
      AND extracted_at = (SELECT max(extracted_at) FROM {{ member_extracts }} WHERE extracted_at <= :extracted_by)
    GROUP BY member_id
)
