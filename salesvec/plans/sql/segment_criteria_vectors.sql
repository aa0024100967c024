-- Criteria vectors: nine zero-filled thresholds, then the label's embedding cut to 1527 values.
WITH flat AS (
    SELECT seg.segment_name, sub.subsegment_name, cri.*,
           COALESCE(seg.segment_name, 'None') || ' ' || COALESCE(sub.subsegment_name, 'None') AS label
    FROM segments seg
    JOIN subsegments sub ON seg.segment_id = sub.segment_id
    JOIN segment_criteria cri ON sub.subsegment_id = cri.subsegment_id
), labels AS (SELECT DISTINCT label FROM flat),
tok AS (SELECT label, unnest(regexp_split_to_array(lower(label), '[^\p{L}\p{Nd}]+')) AS token FROM labels),
h AS (SELECT label, md5(token) AS m FROM tok WHERE token <> ''),
s AS (SELECT label, CAST(CAST('0x' || substr(m, 1, 8) AS BIGINT) % 1536 AS INTEGER) AS slot,
             SUM(CASE WHEN CAST('0x' || substr(m, 9, 1) AS INTEGER) % 2 = 0 THEN 1.0 ELSE -1.0 END) AS v
      FROM h GROUP BY 1, 2),
n AS (SELECT label, sqrt(SUM(v * v)) AS norm FROM s GROUP BY 1 HAVING SUM(v * v) > 0),
emb AS (SELECT n.label, list(COALESCE(s.v, 0.0) / n.norm ORDER BY g.i) AS e
        FROM n CROSS JOIN range(1536) g(i) LEFT JOIN s ON s.label = n.label AND s.slot = g.i
        GROUP BY n.label)
SELECT CAST(f.criteria_id AS VARCHAR) AS id,
       list_resize(list_concat(
           [COALESCE(CAST(f.vac_min AS DOUBLE), 0.0), COALESCE(CAST(f.vac_max AS DOUBLE), 0.0),
            COALESCE(CAST(f.fc_min AS DOUBLE), 0.0), COALESCE(CAST(f.fc_max AS DOUBLE), 0.0),
            COALESCE(CAST(f.ac_min AS DOUBLE), 0.0), COALESCE(CAST(f.ac_max AS DOUBLE), 0.0),
            COALESCE(CAST(f.vmc_min AS DOUBLE), 0.0), COALESCE(CAST(f.vmc_max AS DOUBLE), 0.0),
            COALESCE(CAST(f.ruc_max AS DOUBLE), 0.0)],
           list_slice(emb.e, 1, 1527)), 1536, 0.0) AS "values",
       {'segment_name': f.segment_name, 'subsegment_name': f.subsegment_name, 'criteria_id': f.criteria_id,
        'vac_min': COALESCE(CAST(f.vac_min AS DOUBLE), 0.0), 'vac_max': COALESCE(CAST(f.vac_max AS DOUBLE), 0.0),
        'fc_min': COALESCE(CAST(f.fc_min AS DOUBLE), 0.0), 'fc_max': COALESCE(CAST(f.fc_max AS DOUBLE), 0.0),
        'ac_min': COALESCE(CAST(f.ac_min AS DOUBLE), 0.0), 'ac_max': COALESCE(CAST(f.ac_max AS DOUBLE), 0.0),
        'vmc_min': COALESCE(CAST(f.vmc_min AS DOUBLE), 0.0), 'vmc_max': COALESCE(CAST(f.vmc_max AS DOUBLE), 0.0),
        'ruc_max': COALESCE(CAST(f.ruc_max AS DOUBLE), 0.0), 'il_description': f.il_description} AS metadata
FROM flat f JOIN emb ON f.label = emb.label
