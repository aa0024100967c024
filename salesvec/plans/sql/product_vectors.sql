-- Product vectors: signed feature hashing of lower-cased letter/digit tokens, unit length.
WITH src AS (SELECT product_id, description FROM products WHERE description IS NOT NULL AND price IS NOT NULL),
     tok AS (SELECT product_id, unnest(regexp_split_to_array(lower(description), '[^\p{L}\p{Nd}]+')) AS token FROM src),
     h AS (SELECT product_id, md5(token) AS m FROM tok WHERE token <> ''),
     s AS (SELECT product_id, CAST(CAST('0x' || substr(m, 1, 8) AS BIGINT) % 1536 AS INTEGER) AS slot,
                  SUM(CASE WHEN CAST('0x' || substr(m, 9, 1) AS INTEGER) % 2 = 0 THEN 1.0 ELSE -1.0 END) AS v
           FROM h GROUP BY 1, 2),
     n AS (SELECT product_id, sqrt(SUM(v * v)) AS norm FROM s GROUP BY 1 HAVING SUM(v * v) > 0),
     dense AS (SELECT n.product_id, list(COALESCE(s.v, 0.0) / n.norm ORDER BY g.i) AS vals
               FROM n CROSS JOIN range(1536) g(i)
               LEFT JOIN s ON s.product_id = n.product_id AND s.slot = g.i
               GROUP BY n.product_id)
SELECT CAST(p.product_id AS VARCHAR) AS id, dense.vals AS "values",
       {'product_name': p.product_name, 'price': CAST(p.price AS DOUBLE),
        'product_category_id': p.product_category_id,
        'description_length': CAST(length(p.description) AS BIGINT)} AS metadata
FROM products p JOIN dense ON p.product_id = dense.product_id
