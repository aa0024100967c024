-- Entities each vector job loses to an inner join, with the first reason.
WITH st AS (
    SELECT s.store_id,
           EXISTS (SELECT 1 FROM transactions t WHERE t.store_id = s.store_id) AS has_tx,
           EXISTS (SELECT 1 FROM region_density d WHERE d.density_id = s.region_id) AS has_density,
           EXISTS (SELECT 1 FROM sales_regions r WHERE r.region_id = s.region_id) AS has_region
    FROM stores s
), rp AS (
    SELECT p.salesrep_id,
           EXISTS (SELECT 1 FROM transactions t WHERE t.salesrep_id = p.salesrep_id) AS has_tx,
           EXISTS (SELECT 1 FROM stores s WHERE s.region_id = p.region_id) AS has_store
    FROM sales_personnel p
)
SELECT 'store-segmentation' AS job, store_id AS entity_id,
       CASE WHEN NOT has_tx THEN 'no_transactions' WHEN NOT has_density THEN 'no_density' ELSE 'no_region' END AS reason
FROM st WHERE NOT (has_tx AND has_density AND has_region)
UNION ALL
SELECT 'logistics', store_id, 'no_transactions' FROM st WHERE NOT has_tx
UNION ALL
SELECT 'salespersonnel-data', salesrep_id,
       CASE WHEN NOT has_tx THEN 'no_transactions' ELSE 'no_store_in_region' END
FROM rp WHERE NOT (has_tx AND has_store)
