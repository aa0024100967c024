-- Health summary per namespace of the stored vectors.
SELECT namespace, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE len("values") = 1536) AS BIGINT) AS ok_dimension,
       CAST(COUNT(*) FILTER (WHERE list_bool_and(list_transform("values", lambda x: x = 0))) AS BIGINT) AS zero_vectors,
       CAST(COUNT(*) FILTER (WHERE NOT list_bool_and(list_transform("values", lambda x: isfinite(x)))) AS BIGINT) AS non_finite,
       MIN(written_at) AS first_written, MAX(written_at) AS last_written
FROM vector_records GROUP BY namespace
