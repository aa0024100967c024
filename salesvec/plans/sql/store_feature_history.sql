-- Every month start looks at all transactions recorded before it, in their latest version by then.
WITH span AS (
  SELECT date_trunc('month', MIN(CAST(recorded_at AS TIMESTAMP))) AS first, date_trunc('month', MAX(CAST(recorded_at AS TIMESTAMP))) AS last
  FROM transactions
), months AS (
  SELECT CAST(unnest(generate_series(CAST(first AS TIMESTAMP) + INTERVAL 1 MONTH, CAST(last AS TIMESTAMP) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS as_of
  FROM span
), versions AS (
  SELECT m.as_of, t.*, row_number() OVER (
    PARTITION BY m.as_of, t.transaction_id
    ORDER BY t.recorded_at DESC NULLS LAST, t.total_value DESC NULLS LAST, t.quantity DESC NULLS LAST,
             t.purchase_date DESC NULLS LAST, t.store_id DESC NULLS LAST) AS version
  FROM months m JOIN transactions t ON CAST(t.recorded_at AS TIMESTAMP) < CAST(m.as_of AS TIMESTAMP)
)
SELECT v.store_id, v.as_of, CAST(SUM(v.total_value) AS DECIMAL(28,2)) AS total_sales, CAST(COUNT(*) AS BIGINT) AS total_transactions,
       CAST(SUM(v.total_value) AS DOUBLE) / COUNT(v.total_value) AS avg_transaction_value,
       CAST(COUNT(DISTINCT v.purchase_date) AS BIGINT) AS purchase_frequency
FROM versions v JOIN stores s ON v.store_id = s.store_id
WHERE v.version = 1
GROUP BY 1, 2
