-- Per (store, purchase day): sales and rows of rows recorded before purchase_date + 3 days (UTC).
SELECT store_id, purchase_date, CAST(SUM(total_value) AS DECIMAL(28,2)) AS total_sales,
       CAST(COUNT(*) AS BIGINT) AS transactions
FROM transactions
WHERE store_id IS NOT NULL AND purchase_date IS NOT NULL
  AND epoch_us(recorded_at) < (CAST(epoch(CAST(purchase_date AS TIMESTAMP)) AS BIGINT) + 3 * 86400) * 1000000
GROUP BY store_id, purchase_date
