-- Per store with sales: joined rows, mean of non-NULL values, summed quantity.
SELECT st.store_id, st.store_name,
       CAST(COUNT(t.transaction_id) AS BIGINT) AS total_transactions,
       CAST(SUM(t.total_value) AS DOUBLE) / COUNT(t.total_value) AS avg_transaction_value,
       CAST(SUM(t.quantity) AS BIGINT) AS total_quantity,
       st.address, st.region_id
FROM transactions t
JOIN stores st ON t.store_id = st.store_id
GROUP BY st.store_id, st.store_name, st.address, st.region_id
