-- Brute force over all pairs of valid records: the 10 best other records per record.
WITH rec AS (
{{product_vectors}}
), ok AS (
    SELECT id, "values" AS v FROM rec
    WHERE "values" IS NOT NULL AND len("values") = 1536
      AND list_bool_and(list_transform("values", lambda x: isfinite(x)))
      AND NOT list_bool_and(list_transform("values", lambda x: x = 0))
), scored AS (
    SELECT a.id AS qid, b.id AS cid,
           list_dot_product(a.v, b.v) / (sqrt(list_dot_product(a.v, a.v)) * sqrt(list_dot_product(b.v, b.v))) AS score
    FROM ok a JOIN ok b ON a.id <> b.id
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY qid ORDER BY round(score, 12) DESC, cid ASC) AS rn FROM scored
)
SELECT qid AS product_id, cid AS neighbor_id, score, CAST(rn AS INTEGER) AS rank FROM ranked WHERE rn <= 10
