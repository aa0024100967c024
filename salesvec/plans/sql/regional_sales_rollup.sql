-- Sales rolled up from (department, municipality) to department to the total.
SELECT CAST(GROUPING(r.department) + GROUPING(r.municipality) AS INTEGER) AS level,
       r.department, r.municipality,
       CAST(SUM(t.total_value) AS DECIMAL(28,2)) AS total_sales,
       CAST(COUNT(*) AS BIGINT) AS transactions,
       CAST(COUNT(DISTINCT t.store_id) AS BIGINT) AS stores
FROM transactions t
JOIN stores st ON t.store_id = st.store_id
JOIN sales_regions r ON st.region_id = r.region_id
GROUP BY ROLLUP (r.department, r.municipality)
