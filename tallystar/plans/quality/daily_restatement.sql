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
SELECT calendar_date, count(*) AS corrected_facts,
    count(*) FILTER (last_kind = 'VOID') AS voided_facts,
    sum(if(last_kind = 'VOID', 0, coalesce(amount, transaction_amount, 0)))
        - sum(coalesce(transaction_amount, 0)) AS amount_change,
    count(*) FILTER (last_kind <> 'VOID' AND coalesce(label, is_fraud) <> 0)
        - count(*) FILTER (is_fraud <> 0) AS fraud_count_change
FROM fact_transaction JOIN changes USING (transaction_key) JOIN dim_date USING (date_key)
GROUP BY ALL
