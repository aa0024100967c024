-- Per category: products, embeddable ones, mean price and mean description length.
SELECT product_category_id, CAST(COUNT(*) AS BIGINT) AS products,
       CAST(COUNT(*) FILTER (WHERE price IS NOT NULL AND regexp_matches(description, '[\p{L}\p{Nd}]')) AS BIGINT) AS embeddable,
       CAST(SUM(price) AS DOUBLE) / COUNT(price) AS avg_price,
       AVG(CAST(length(description) AS DOUBLE)) AS avg_description_length
FROM products GROUP BY product_category_id
