WITH verdicts AS (
    SELECT transaction_key, last(new_is_fraud ORDER BY corrected_ts, correction_id) AS verdict
    FROM fact_corrections WHERE change_kind = 'AMEND' AND new_is_fraud IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT calendar_date, count(*) FILTER (signal_count >= 1) AS alerts,
        count(*) FILTER (coalesce(verdict, is_fraud) = 1) AS frauds,
        count(*) FILTER (coalesce(verdict, is_fraud) = 1 AND signal_count >= 1) AS hits
    FROM fact_transaction
    JOIN dim_date USING (date_key)
    JOIN dim_risk_signal USING (risk_signal_key)
    LEFT JOIN verdicts USING (transaction_key)
    GROUP BY ALL
)
SELECT calendar_date, alerts, frauds AS total_frauds, hits AS true_positives,
    ((20000 * hits::HUGEINT + frauds) // nullif(2 * frauds, 0)
        * 0.01)::DECIMAL(5, 2) AS recall_pct,
    ((20000 * hits::HUGEINT + alerts) // nullif(2 * alerts, 0)
        * 0.01)::DECIMAL(5, 2) AS precision_pct
FROM days
