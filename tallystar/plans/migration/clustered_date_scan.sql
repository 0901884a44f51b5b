SELECT date_key, count(*) AS transaction_count,
    sum(coalesce(transaction_amount, 0)) AS total_amount,
    count(*) FILTER (is_fraud = 1) AS fraud_count
FROM fact_transaction
WHERE date_key BETWEEN 2024011500 AND 2024012123
GROUP BY ALL
