-- The size of the files is left out.
WITH revenue_rows AS (
    SELECT f.*, calendar_date, account_id AS merchant_id, coalesce(transaction_amount, 0) AS amount
    FROM fact_transaction f
    JOIN dim_date USING (date_key)
    JOIN dim_transaction_type USING (transaction_type_key)
    JOIN dim_account ON account_key = dest_account_key
    WHERE is_revenue_bearing = 1 AND account_class = 'MERCHANT'
)
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_transaction_type', count(*) FROM dim_transaction_type
UNION ALL SELECT 'dim_account', count(*) FROM dim_account
UNION ALL SELECT 'dim_risk_signal', count(*) FROM dim_risk_signal
UNION ALL SELECT 'dim_location', count(*) FROM dim_location
UNION ALL SELECT 'fact_transaction', count(*) FROM fact_transaction
UNION ALL SELECT 'fact_merchant_revenue', count(DISTINCT (calendar_date, dest_account_key))
FROM revenue_rows
UNION ALL
SELECT 'fact_daily_financial_activity', count(DISTINCT (calendar_date, transaction_type_key))
FROM fact_transaction JOIN dim_date USING (date_key)
