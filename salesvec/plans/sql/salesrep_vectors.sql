-- Rep vectors with the region store factor k: k*sales, k*rows, distinct stores, mean.
WITH k AS (SELECT region_id, COUNT(*) AS n FROM stores WHERE region_id IS NOT NULL GROUP BY region_id),
     tx AS (SELECT salesrep_id, SUM(total_value) AS s, COUNT(transaction_id) AS c,
                   COUNT(total_value) AS cv, COUNT(DISTINCT store_id) AS u
            FROM transactions GROUP BY salesrep_id),
     p AS (SELECT sp.salesrep_id, sp.salesrep_name, sp.region_id,
                  CAST(tx.s * k.n AS DOUBLE) AS f0, CAST(tx.c * k.n AS DOUBLE) AS f1,
                  CAST(tx.u AS DOUBLE) AS f2, CAST(tx.s AS DOUBLE) / tx.cv AS f3
           FROM sales_personnel sp
           JOIN tx ON sp.salesrep_id = tx.salesrep_id
           JOIN k ON sp.region_id = k.region_id)
SELECT CAST(salesrep_id AS VARCHAR) AS id,
       list_resize([f0, f1, f2, f3], 1536, 0.0) AS "values",
       {'salesrep_name': salesrep_name, 'region_id': region_id} AS metadata
FROM p
WHERE f0 IS NOT NULL AND f3 IS NOT NULL AND isfinite(f3)
