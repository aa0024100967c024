-- One default embedding per distinct description (byte-exact), with its product count.
WITH d AS (SELECT description, COUNT(*) AS products FROM products WHERE description IS NOT NULL GROUP BY 1),
     tok AS (SELECT description, unnest(regexp_split_to_array(lower(description), '[^\p{L}\p{Nd}]+')) AS token FROM d),
     h AS (SELECT description, md5(token) AS m FROM tok WHERE token <> ''),
     s AS (SELECT description, CAST(CAST('0x' || substr(m, 1, 8) AS BIGINT) % 1536 AS INTEGER) AS slot,
                  SUM(CASE WHEN CAST('0x' || substr(m, 9, 1) AS INTEGER) % 2 = 0 THEN 1.0 ELSE -1.0 END) AS v
           FROM h GROUP BY 1, 2),
     n AS (SELECT description, sqrt(SUM(v * v)) AS norm FROM s GROUP BY 1 HAVING SUM(v * v) > 0),
     dense AS (SELECT n.description, list(COALESCE(s.v, 0.0) / n.norm ORDER BY g.i) AS vals
               FROM n CROSS JOIN range(1536) g(i)
               LEFT JOIN s ON s.description = n.description AND s.slot = g.i
               GROUP BY n.description)
SELECT d.description, CAST(d.products AS BIGINT) AS products, dense.vals AS "values"
FROM d LEFT JOIN dense ON d.description = dense.description
