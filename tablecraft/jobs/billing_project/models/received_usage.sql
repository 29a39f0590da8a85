SELECT usage_id, row_id, batch_no, org_id, member_id, status, amount
FROM {{ usage_batches }}
WHERE batch_no <= :last_batch
