WITH pairs AS (
    SELECT calendar_date, type_name, count(*) AS transaction_count,
        sum(coalesce(transaction_amount, 0)) AS total_amount
    FROM fact_transaction
    JOIN dim_date USING (date_key)
    JOIN dim_transaction_type USING (transaction_type_key)
    GROUP BY calendar_date, transaction_type_key, type_name
)
SELECT *, 1 + (SELECT count(*) FROM pairs o WHERE o.total_amount > p.total_amount) AS amount_rank
FROM pairs p
WHERE amount_rank <= 10
ORDER BY amount_rank
