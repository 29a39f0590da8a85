SELECT usage_id, row_id, batch_no, loaded_at, member_id, status, occurred_at, amount
FROM {{ usage_batches }}
WHERE loaded_at <= :run_at
