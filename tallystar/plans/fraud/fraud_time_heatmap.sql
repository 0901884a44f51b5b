WITH facts AS (
    SELECT 24 * (isodow(calendar_datetime) - 1) + hour(calendar_datetime) AS cell, *
    FROM fact_transaction
    JOIN dim_date USING (date_key)
    JOIN dim_risk_signal USING (risk_signal_key)
), cells AS (
    SELECT cell, count(transaction_key) AS facts, count(*) FILTER (signal_count >= 1) AS alerts,
        count(*) FILTER (is_fraud = 1) AS frauds,
        coalesce(sum(transaction_amount) FILTER (is_fraud = 1), 0) AS fraud_amount
    FROM range(168) AS week (cell) LEFT JOIN facts USING (cell)
    GROUP BY ALL
)
SELECT cell // 24 + 1 AS day_of_week, cell % 24 AS hour_of_day, facts AS transaction_count,
    alerts AS alert_count, frauds AS fraud_count, fraud_amount,
    ((2000000 * frauds::HUGEINT + facts) // nullif(2 * facts, 0)
        * 0.0001)::DECIMAL(7, 4) AS fraud_rate_pct
FROM cells
