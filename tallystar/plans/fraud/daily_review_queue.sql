WITH candidates AS (
    SELECT *, row_number() OVER (
        ORDER BY risk_score DESC, transaction_amount DESC NULLS LAST, transaction_key,
            risk_signal_key
    ) AS urgency
    FROM fact_transaction
    JOIN dim_date USING (date_key)
    JOIN dim_risk_signal USING (risk_signal_key)
    WHERE signal_count >= 1
), firsts AS (
    SELECT * FROM candidates
    QUALIFY urgency = min(urgency) OVER (PARTITION BY calendar_date, transaction_key)
)
SELECT calendar_date,
    row_number() OVER (PARTITION BY calendar_date ORDER BY urgency) AS queue_position,
    transaction_key, transaction_amount, risk_score, risk_tier, reason_code_list
FROM firsts
QUALIFY queue_position <= 20
