SELECT org_id, total_amount FROM {{ org_invoices }} WHERE total_amount < 0
