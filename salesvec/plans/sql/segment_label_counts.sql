-- Distinct "segment subsegment" labels of the criteria rows.
SELECT COALESCE(seg.segment_name, 'None') || ' ' || COALESCE(sub.subsegment_name, 'None') AS label,
       CAST(COUNT(*) AS BIGINT) AS criteria
FROM segments seg
JOIN subsegments sub ON seg.segment_id = sub.segment_id
JOIN segment_criteria cri ON sub.subsegment_id = cri.subsegment_id
GROUP BY 1
