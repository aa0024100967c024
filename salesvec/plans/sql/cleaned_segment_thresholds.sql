-- The nine thresholds as doubles, NULL as 0.0, with the count of NULLs.
SELECT criteria_id,
       COALESCE(CAST(vac_min AS DOUBLE), 0.0) AS vac_min, COALESCE(CAST(vac_max AS DOUBLE), 0.0) AS vac_max,
       COALESCE(CAST(fc_min AS DOUBLE), 0.0) AS fc_min, COALESCE(CAST(fc_max AS DOUBLE), 0.0) AS fc_max,
       COALESCE(CAST(ac_min AS DOUBLE), 0.0) AS ac_min, COALESCE(CAST(ac_max AS DOUBLE), 0.0) AS ac_max,
       COALESCE(CAST(vmc_min AS DOUBLE), 0.0) AS vmc_min, COALESCE(CAST(vmc_max AS DOUBLE), 0.0) AS vmc_max,
       COALESCE(CAST(ruc_max AS DOUBLE), 0.0) AS ruc_max,
       CAST((vac_min IS NULL)::INT + (vac_max IS NULL)::INT + (fc_min IS NULL)::INT + (fc_max IS NULL)::INT
            + (ac_min IS NULL)::INT + (ac_max IS NULL)::INT + (vmc_min IS NULL)::INT + (vmc_max IS NULL)::INT
            + (ruc_max IS NULL)::INT AS INTEGER) AS nulls
FROM segment_criteria
