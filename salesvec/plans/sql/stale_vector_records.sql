-- Stored rows whose id is the decimal text of no current key of their namespace's source.
WITH keys AS (
    SELECT 'store-segmentation' AS namespace, CAST(store_id AS VARCHAR) AS id FROM stores
    UNION ALL SELECT 'logistics', CAST(store_id AS VARCHAR) FROM stores
    UNION ALL SELECT 'segmentcriteria', CAST(criteria_id AS VARCHAR) FROM segment_criteria
    UNION ALL SELECT 'product_descriptions_2024', CAST(product_id AS VARCHAR) FROM products
    UNION ALL SELECT 'default_namespace', CAST(product_id AS VARCHAR) FROM products
    UNION ALL SELECT 'salespersonnel-data', CAST(salesrep_id AS VARCHAR) FROM sales_personnel
)
SELECT v.namespace, v.id, v.written_at FROM vector_records v
WHERE v.namespace IN ('store-segmentation', 'logistics', 'segmentcriteria', 'product_descriptions_2024',
                      'default_namespace', 'salespersonnel-data')
  AND NOT EXISTS (SELECT 1 FROM keys k WHERE k.namespace = v.namespace AND k.id = v.id)
