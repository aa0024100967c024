-- Per (known store, month): exact sales, rows and distinct active days.
SELECT t.store_id, CAST(date_trunc('month', t.purchase_date) AS DATE) AS month,
       CAST(SUM(t.total_value) AS DECIMAL(28,2)) AS total_sales, CAST(COUNT(*) AS BIGINT) AS transactions,
       CAST(COUNT(DISTINCT t.purchase_date) AS BIGINT) AS active_days
FROM transactions t JOIN stores st ON t.store_id = st.store_id
WHERE t.purchase_date IS NOT NULL
GROUP BY 1, 2
