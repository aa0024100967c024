-- Reps ranked within their region by exact total sales.
WITH tot AS (
    SELECT sp.region_id, sp.salesrep_id, SUM(t.total_value) AS total_sales
    FROM sales_personnel sp JOIN transactions t ON sp.salesrep_id = t.salesrep_id
    WHERE sp.region_id IS NOT NULL
    GROUP BY 1, 2 HAVING SUM(t.total_value) IS NOT NULL
)
SELECT region_id, salesrep_id, CAST(total_sales AS DECIMAL(28,2)) AS total_sales,
       CAST(RANK() OVER (PARTITION BY region_id ORDER BY total_sales DESC) AS INTEGER) AS rank,
       CAST(COUNT(*) OVER (PARTITION BY region_id) AS INTEGER) AS reps_in_region
FROM tot
