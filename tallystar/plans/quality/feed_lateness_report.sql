WITH deliveries AS (
    SELECT transaction_key, DATE '2024-01-01' + floor((step - 1) / 24)::INT AS calendar_date,
        date_diff('hour', TIMESTAMP '2024-01-01', date_trunc('hour', received_ts)) - (step - 1)
            AS delay,
        count(*) AS copies
    FROM ledger GROUP BY ALL
)
SELECT calendar_date, sum(copies)::BIGINT AS delivered_rows, count(*) AS transactions,
    count(*) FILTER (delay < 0) AS early_count, count(*) FILTER (delay >= 24) AS late_count,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay_hours,
    max(delay) AS max_delay_hours
FROM deliveries
GROUP BY ALL
