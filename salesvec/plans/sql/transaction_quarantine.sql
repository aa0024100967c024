-- Transactions failing a rule, with the first failing rule.
SELECT transaction_id, store_id, salesrep_id, recorded_at, reason FROM (
    SELECT t.*,
           CASE WHEN t.store_id IS NULL THEN 'null_store_id'
                WHEN t.store_id NOT IN (SELECT store_id FROM stores) THEN 'unknown_store'
                WHEN t.total_value IS NULL THEN 'null_total_value'
                WHEN t.purchase_date IS NULL THEN 'null_purchase_date'
                WHEN t.quantity IS NULL THEN 'null_quantity'
                WHEN t.salesrep_id IS NOT NULL AND t.salesrep_id NOT IN (SELECT salesrep_id FROM sales_personnel)
                     THEN 'unknown_salesrep'
           END AS reason
    FROM transactions t
) WHERE reason IS NOT NULL
