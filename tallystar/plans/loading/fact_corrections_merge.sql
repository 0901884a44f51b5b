WITH changes AS (
    SELECT transaction_key, count(*) AS corrections,
        last(change_kind ORDER BY corrected_ts, correction_id) AS last_kind,
        last(new_amount ORDER BY corrected_ts, correction_id)
            FILTER (change_kind = 'AMEND' AND new_amount IS NOT NULL) AS amount,
        last(new_is_fraud ORDER BY corrected_ts, correction_id)
            FILTER (change_kind = 'AMEND' AND new_is_fraud IS NOT NULL) AS label
    FROM (SELECT DISTINCT * FROM fact_corrections WHERE change_kind IN ('AMEND', 'VOID'))
    GROUP BY ALL
)
SELECT transaction_key, date_key, coalesce(amount, transaction_amount) AS transaction_amount,
    coalesce(label, is_fraud) <> 0 AS is_fraud, coalesce(corrections, 0) AS corrections
FROM fact_transaction LEFT JOIN changes USING (transaction_key)
WHERE last_kind IS DISTINCT FROM 'VOID'
