WITH revenue_rows AS (
    SELECT f.*, calendar_date, account_id AS merchant_id, coalesce(transaction_amount, 0) AS amount
    FROM fact_transaction f
    JOIN dim_date USING (date_key)
    JOIN dim_transaction_type USING (transaction_type_key)
    JOIN dim_account ON account_key = dest_account_key
    WHERE is_revenue_bearing = 1 AND account_class = 'MERCHANT'
), merchants AS (
    SELECT merchant_id, sum(amount) AS revenue, (revenue::DECIMAL(34, 2) * 100)::HUGEINT AS cents
    FROM revenue_rows GROUP BY merchant_id HAVING revenue > 0
), ordered AS (
    SELECT *, row_number() OVER falling AS revenue_position, sum(cents) OVER falling AS so_far,
        sum(cents) OVER () AS total
    FROM merchants
    WINDOW falling AS (ORDER BY revenue DESC, merchant_id)
)
SELECT merchant_id, revenue, revenue_position,
    ((2000000 * so_far::HUGEINT + total) // nullif(2 * total, 0)
        * 0.0001)::DECIMAL(7, 4) AS cumulative_pct,
    CASE WHEN 100 * (so_far - cents) < 80 * total THEN 'A'
        WHEN 100 * (so_far - cents) < 95 * total THEN 'B' ELSE 'C' END AS revenue_class
FROM ordered
