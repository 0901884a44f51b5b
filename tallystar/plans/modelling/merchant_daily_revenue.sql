WITH revenue_rows AS (
    SELECT f.*, calendar_date, account_id AS merchant_id, coalesce(transaction_amount, 0) AS amount
    FROM fact_transaction f
    JOIN dim_date USING (date_key)
    JOIN dim_transaction_type USING (transaction_type_key)
    JOIN dim_account ON account_key = dest_account_key
    WHERE is_revenue_bearing = 1 AND account_class = 'MERCHANT'
), day_keys AS (
    SELECT calendar_date, arg_min(date_key, step_number) AS activity_date_key
    FROM dim_date GROUP BY ALL
), grouped AS (
    SELECT calendar_date, dest_account_key, count(*) AS payment_count, sum(amount) AS gross_revenue,
        (sum(amount)::DECIMAL(34, 2) * 100)::HUGEINT AS cents, count(transaction_amount) AS known,
        max(transaction_amount) AS max_ticket_value,
        count(DISTINCT orig_account_key) AS distinct_payers
    FROM revenue_rows GROUP BY ALL
)
SELECT activity_date_key, dest_account_key AS merchant_account_key, payment_count, gross_revenue,
    (sign(cents) * sign(known) * ((2 * abs(cents) + abs(known)) // nullif(2 * abs(known), 0))
        * 0.01)::DECIMAL(18, 2) AS avg_ticket_value,
    max_ticket_value, distinct_payers
FROM grouped JOIN day_keys USING (calendar_date)
