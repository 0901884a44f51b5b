WITH revenue_rows AS (
    SELECT f.*, calendar_date, account_id AS merchant_id, coalesce(transaction_amount, 0) AS amount
    FROM fact_transaction f
    JOIN dim_date USING (date_key)
    JOIN dim_transaction_type USING (transaction_type_key)
    JOIN dim_account ON account_key = dest_account_key
    WHERE is_revenue_bearing = 1 AND account_class = 'MERCHANT'
), daily AS (
    SELECT calendar_date, sum(amount) AS daily_revenue FROM revenue_rows GROUP BY ALL
), framed AS (
    SELECT *, sum((daily_revenue::DECIMAL(34, 2) * 100)::HUGEINT * 10000) OVER week AS micros,
        count(*) OVER week AS days
    FROM daily
    WINDOW week AS (ORDER BY calendar_date ROWS 6 PRECEDING)
)
SELECT calendar_date, daily_revenue,
    (sign(micros) * sign(days) * ((2 * abs(micros) + abs(days)) // nullif(2 * abs(days), 0))
        * 0.000001)::DECIMAL(32, 6) AS revenue_7day_moving_avg
FROM framed
ORDER BY calendar_date
