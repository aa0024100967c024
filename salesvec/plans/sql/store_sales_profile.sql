-- Per store left after the geography joins: sales totals, activity and geography.
SELECT st.store_id, st.store_name,
       CAST(SUM(t.total_value) AS DECIMAL(28,2)) AS total_sales,
       CAST(COUNT(t.transaction_id) AS BIGINT) AS total_transactions,
       CAST(SUM(t.total_value) AS DOUBLE) / COUNT(t.total_value) AS avg_transaction_value,
       CAST(COUNT(DISTINCT t.purchase_date) AS BIGINT) AS purchase_frequency,
       d.population_density, d.total_population, d.area_sq_km,
       r.department, r.municipality
FROM transactions t
JOIN stores st ON t.store_id = st.store_id
JOIN region_density d ON st.region_id = d.density_id
JOIN sales_regions r ON st.region_id = r.region_id
GROUP BY st.store_id, st.store_name, d.population_density, d.total_population, d.area_sq_km,
         r.department, r.municipality
