-- One row per transaction_id: greatest recorded_at, then total_value, then quantity (NULL lowest);
-- store, rep and purchase date only make a remaining tie deterministic.
SELECT transaction_id, store_id, salesrep_id, purchase_date, quantity, total_value, recorded_at
FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_id
                                 ORDER BY recorded_at DESC, total_value DESC NULLS LAST, quantity DESC NULLS LAST,
                                          store_id DESC NULLS LAST, salesrep_id DESC NULLS LAST,
                                          purchase_date DESC NULLS LAST) AS rn
    FROM transactions
) WHERE rn = 1
