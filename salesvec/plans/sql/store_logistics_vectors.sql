-- Logistics vectors: four features then zeros; stores with a NULL feature are left out.
WITH p AS (
    SELECT st.store_id, st.store_name, st.address, st.region_id,
           CAST(COUNT(t.transaction_id) AS DOUBLE) AS f0,
           CAST(SUM(t.total_value) AS DOUBLE) / COUNT(t.total_value) AS f1,
           CAST(SUM(t.quantity) AS DOUBLE) AS f2,
           CAST(st.region_id AS DOUBLE) AS f3
    FROM transactions t JOIN stores st ON t.store_id = st.store_id
    GROUP BY st.store_id, st.store_name, st.address, st.region_id
)
SELECT CAST(store_id AS VARCHAR) AS id,
       list_resize([f0, f1, f2, f3], 1536, 0.0) AS "values",
       {'store_name': store_name, 'address': address, 'region_id': region_id} AS metadata
FROM p
WHERE f1 IS NOT NULL AND f2 IS NOT NULL AND f3 IS NOT NULL AND isfinite(f1)
