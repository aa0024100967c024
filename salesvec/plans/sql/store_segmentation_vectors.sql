-- Segmentation vectors: six features then zeros; stores with a NULL feature are left out.
WITH p AS (
    SELECT st.store_id, st.store_name, r.department, r.municipality, d.area_sq_km,
           CAST(SUM(t.total_value) AS DOUBLE) AS f0,
           CAST(COUNT(t.transaction_id) AS DOUBLE) AS f1,
           CAST(SUM(t.total_value) AS DOUBLE) / COUNT(t.total_value) AS f2,
           CAST(COUNT(DISTINCT t.purchase_date) AS DOUBLE) AS f3,
           CAST(d.population_density AS DOUBLE) AS f4,
           CAST(d.total_population AS DOUBLE) AS f5
    FROM transactions t
    JOIN stores st ON t.store_id = st.store_id
    JOIN region_density d ON st.region_id = d.density_id
    JOIN sales_regions r ON st.region_id = r.region_id
    GROUP BY st.store_id, st.store_name, r.department, r.municipality, d.area_sq_km,
             d.population_density, d.total_population
)
SELECT CAST(store_id AS VARCHAR) AS id,
       list_resize([f0, f1, f2, f3, f4, f5], 1536, 0.0) AS "values",
       {'store_name': store_name, 'department': department, 'municipality': municipality,
        'area_sq_km': CAST(area_sq_km AS DOUBLE)} AS metadata
FROM p
WHERE f0 IS NOT NULL AND f2 IS NOT NULL AND f4 IS NOT NULL AND f5 IS NOT NULL AND isfinite(f2)
