WITH used AS (SELECT DISTINCT * FROM ledger WHERE dest_id IS NOT NULL AND amount >= 0)
SELECT DATE '2024-01-01' + floor((step - 1) / 24)::INT AS calendar_date, type_code,
    count(*) AS transaction_count, sum(amount) AS total_amount, max(amount) AS max_amount,
    count(*) FILTER (is_fraud) AS fraud_count, sum(if(is_fraud, amount, 0)) AS fraud_amount,
    count(*) FILTER (is_flagged_fraud) AS flagged_count
FROM used
GROUP BY ALL
