-- A store meets a criteria row if it satisfies as many thresholds as the row has.
WITH bounds AS (
    SELECT u.criteria_id, m.feature, m.bound, CAST(u.value AS DOUBLE) * m.unit AS value
    FROM (UNPIVOT segment_criteria ON vac_min, vac_max, fc_min, fc_max, ac_min, ac_max, vmc_min, vmc_max, ruc_max
          INTO NAME threshold VALUE value) u
    JOIN criteria_features m USING (threshold)
),
totals AS (
    SELECT t.store_id,
           CAST(sum(t.total_value) AS DOUBLE) AS total_sales,
           CAST(count(t.transaction_id) AS DOUBLE) AS total_transactions,
           CAST(sum(t.total_value) AS DOUBLE) / count(t.total_value) AS avg_transaction_value,
           CAST(count(DISTINCT t.purchase_date) AS DOUBLE) AS purchase_frequency,
           CAST(any_value(d.population_density) AS DOUBLE) AS population_density
    FROM transactions t
    JOIN stores s USING (store_id)
    LEFT JOIN region_density d ON d.density_id = s.region_id
    GROUP BY t.store_id
),
features AS (
    UNPIVOT totals ON total_sales, total_transactions, avg_transaction_value, purchase_frequency, population_density
    INTO NAME feature VALUE value
),
needed AS (SELECT criteria_id, count(*) AS n FROM bounds GROUP BY criteria_id),
met AS (
    SELECT f.store_id, b.criteria_id, count(*) AS n
    FROM bounds b
    JOIN features f ON f.feature = b.feature
        AND CASE b.bound WHEN 'min' THEN f.value >= b.value ELSE f.value <= b.value END
    GROUP BY f.store_id, b.criteria_id
)
SELECT met.store_id, met.criteria_id, c.subsegment_id, sub.segment_id
FROM met
JOIN needed USING (criteria_id, n)
JOIN segment_criteria c USING (criteria_id)
LEFT JOIN subsegments sub USING (subsegment_id)
