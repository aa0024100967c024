-- The literal rep x transaction x region-store join, grouped by rep; the mean comes
-- from the rep's own transactions, which the fan-out does not change.
WITH mean AS (
    SELECT salesrep_id, CAST(SUM(total_value) AS DOUBLE) / COUNT(total_value) AS avg_sale_value
    FROM transactions GROUP BY salesrep_id
)
SELECT sp.salesrep_id, sp.salesrep_name, sp.region_id,
       CAST(SUM(t.total_value) AS DECIMAL(38,2)) AS total_sales,
       CAST(COUNT(t.transaction_id) AS BIGINT) AS total_transactions,
       CAST(COUNT(DISTINCT t.store_id) AS BIGINT) AS unique_stores,
       ANY_VALUE(m.avg_sale_value) AS avg_sale_value
FROM sales_personnel sp
JOIN transactions t ON sp.salesrep_id = t.salesrep_id
JOIN stores st ON sp.region_id = st.region_id
JOIN mean m ON m.salesrep_id = sp.salesrep_id
GROUP BY sp.salesrep_id, sp.salesrep_name, sp.region_id
