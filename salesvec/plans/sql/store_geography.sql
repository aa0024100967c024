-- Stores with density and region names; unmatched regions vanish.
SELECT st.store_id, st.store_name, st.region_id, r.department, r.municipality,
       d.population_density, d.total_population, d.area_sq_km
FROM stores st
JOIN region_density d ON st.region_id = d.density_id
JOIN sales_regions r ON st.region_id = r.region_id
