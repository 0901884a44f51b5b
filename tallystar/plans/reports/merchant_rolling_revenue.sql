WITH revenue_rows AS (
    SELECT f.*, calendar_date, account_id AS merchant_id, coalesce(transaction_amount, 0) AS amount
    FROM fact_transaction f
    JOIN dim_date USING (date_key)
    JOIN dim_transaction_type USING (transaction_type_key)
    JOIN dim_account ON account_key = dest_account_key
    WHERE is_revenue_bearing = 1 AND account_class = 'MERCHANT'
), days AS (
    SELECT merchant_id,
        unnest(generate_series(min(calendar_date), max(calendar_date), INTERVAL 1 DAY))::DATE
            AS calendar_date
    FROM revenue_rows GROUP BY merchant_id
), daily AS (
    SELECT merchant_id, calendar_date AS day, sum(amount) AS amount FROM revenue_rows GROUP BY ALL
), weeks AS (
    SELECT merchant_id, calendar_date,
        sum(if(calendar_date = day, amount, 0)) AS daily_revenue,
        sum(if(calendar_date - day BETWEEN 0 AND 6, amount, 0)) AS revenue_7d,
        sum(if(calendar_date - day BETWEEN 7 AND 13, amount, 0)) AS previous_7d,
        ((revenue_7d - previous_7d)::DECIMAL(34, 2) * 100)::HUGEINT * 10000 AS change,
        (greatest(previous_7d, 0)::DECIMAL(34, 2) * 100)::HUGEINT AS base
    FROM days JOIN daily USING (merchant_id)
    GROUP BY merchant_id, calendar_date
)
SELECT * EXCLUDE (change, base),
    (sign(change) * sign(base) * ((2 * abs(change) + abs(base)) // nullif(2 * abs(base), 0))
        * 0.01)::DECIMAL(28, 2) AS change_pct
FROM weeks
