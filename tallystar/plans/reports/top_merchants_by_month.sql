WITH revenue_rows AS (
    SELECT f.*, calendar_date, account_id AS merchant_id, coalesce(transaction_amount, 0) AS amount
    FROM fact_transaction f
    JOIN dim_date USING (date_key)
    JOIN dim_transaction_type USING (transaction_type_key)
    JOIN dim_account ON account_key = dest_account_key
    WHERE is_revenue_bearing = 1 AND account_class = 'MERCHANT'
), monthly AS (
    SELECT date_trunc('month', calendar_date)::DATE AS month_start, merchant_id,
        sum(amount) AS revenue
    FROM revenue_rows GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY month_start ORDER BY revenue DESC) AS revenue_rank,
        (revenue::DECIMAL(34, 2) * 100)::HUGEINT * 10000 AS part,
        sum((revenue::DECIMAL(34, 2) * 100)::HUGEINT) OVER (PARTITION BY month_start) AS whole
    FROM monthly
)
SELECT month_start, merchant_id, revenue, revenue_rank,
    (sign(part) * sign(whole) * ((2 * abs(part) + abs(whole)) // nullif(2 * abs(whole), 0))
        * 0.01)::DECIMAL(28, 2) AS share_pct,
    (
        SELECT p.revenue_rank FROM ranked p
        WHERE p.merchant_id = r.merchant_id AND p.month_start = r.month_start - INTERVAL 1 MONTH
    ) AS previous_rank
FROM ranked r
WHERE revenue_rank <= 10
