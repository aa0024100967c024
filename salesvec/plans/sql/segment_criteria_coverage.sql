-- Per segment: subsegments, empty ones, criteria, criteria with NULL thresholds, inverted ranges.
WITH c AS (
    SELECT subsegment_id, COUNT(*) AS n,
           COUNT(*) FILTER (WHERE vac_min IS NULL OR vac_max IS NULL OR fc_min IS NULL OR fc_max IS NULL
                              OR ac_min IS NULL OR ac_max IS NULL OR vmc_min IS NULL OR vmc_max IS NULL
                              OR ruc_max IS NULL) AS with_nulls,
           COUNT(*) FILTER (WHERE COALESCE(vac_min > vac_max, FALSE) OR COALESCE(fc_min > fc_max, FALSE)
                              OR COALESCE(ac_min > ac_max, FALSE) OR COALESCE(vmc_min > vmc_max, FALSE)) AS inverted
    FROM segment_criteria WHERE subsegment_id IS NOT NULL GROUP BY subsegment_id
), s AS (
    SELECT sub.segment_id, COUNT(*) AS subsegments, COUNT(*) FILTER (WHERE c.n IS NULL) AS empty_subsegments,
           COALESCE(SUM(c.n), 0) AS criteria, COALESCE(SUM(c.with_nulls), 0) AS with_nulls,
           COALESCE(SUM(c.inverted), 0) AS inverted
    FROM subsegments sub LEFT JOIN c ON sub.subsegment_id = c.subsegment_id GROUP BY sub.segment_id
)
SELECT seg.segment_id, CAST(COALESCE(s.subsegments, 0) AS BIGINT) AS subsegments,
       CAST(COALESCE(s.empty_subsegments, 0) AS BIGINT) AS empty_subsegments,
       CAST(COALESCE(s.criteria, 0) AS BIGINT) AS criteria, CAST(COALESCE(s.with_nulls, 0) AS BIGINT) AS with_nulls,
       CAST(COALESCE(s.inverted, 0) AS BIGINT) AS inverted
FROM segments seg LEFT JOIN s ON seg.segment_id = s.segment_id
