-- Rows the rep-region-store join makes per rep.
WITH k AS (SELECT region_id, COUNT(*) AS n FROM stores WHERE region_id IS NOT NULL GROUP BY region_id),
     tx AS (SELECT salesrep_id, COUNT(*) AS n FROM transactions GROUP BY salesrep_id)
SELECT sp.salesrep_id, sp.region_id,
       CAST(COALESCE(k.n, 0) AS BIGINT) AS stores_in_region,
       CAST(COALESCE(tx.n, 0) AS BIGINT) AS rep_transactions,
       CAST(COALESCE(k.n, 0) * COALESCE(tx.n, 0) AS BIGINT) AS joined_rows
FROM sales_personnel sp
LEFT JOIN k ON sp.region_id = k.region_id
LEFT JOIN tx ON sp.salesrep_id = tx.salesrep_id
