-- Per purchase month: rows, rows two or more days late, greatest lag in whole days.
WITH lagged AS (
    SELECT date_trunc('month', purchase_date) AS month,
           epoch_us(recorded_at) - CAST(epoch(CAST(purchase_date AS TIMESTAMP)) AS BIGINT) * 1000000 AS lag
    FROM transactions WHERE purchase_date IS NOT NULL
)
SELECT CAST(month AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE lag >= 2 * 86400000000) AS BIGINT) AS late_rows,
       CAST(floor(MAX(lag) / 86400000000) AS INTEGER) AS max_lag_days
FROM lagged GROUP BY month
