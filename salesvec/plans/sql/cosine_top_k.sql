-- Brute force: every valid request against every valid stored vector of its namespace.
WITH req AS (
    SELECT query_id, namespace, query_values AS q, k, filter_field, filter_value
    FROM vector_queries
    WHERE query_values IS NOT NULL AND len(query_values) = 1536
      AND list_bool_and(list_transform(query_values, lambda x: isfinite(x)))
      AND NOT list_bool_and(list_transform(query_values, lambda x: x = 0))
), cand AS (
    SELECT namespace, id, "values" AS v, metadata
    FROM vector_records
    WHERE "values" IS NOT NULL AND len("values") = 1536
      AND list_bool_and(list_transform("values", lambda x: isfinite(x)))
      AND NOT list_bool_and(list_transform("values", lambda x: x = 0))
), scored AS (
    SELECT r.query_id, c.id, r.k,
           list_dot_product(r.q, c.v) / (sqrt(list_dot_product(r.q, r.q)) * sqrt(list_dot_product(c.v, c.v))) AS score
    FROM req r JOIN cand c ON r.namespace = c.namespace
    WHERE r.filter_field IS NULL
       OR json_extract_string(c.metadata, '$.' || r.filter_field) = r.filter_value
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY query_id ORDER BY round(score, 12) DESC, id ASC) AS rn
    FROM scored
)
SELECT query_id, id, score, CAST(rn AS INTEGER) AS rank FROM ranked WHERE rn <= k
