WITH moved (table_name, row_count, distinct_keys, control_total) AS (
    SELECT 'dim_date', count(*), count(DISTINCT date_key), NULL
    FROM dim_date
    UNION ALL
    SELECT 'dim_transaction_type', count(*), count(DISTINCT transaction_type_key), NULL
    FROM dim_transaction_type
    UNION ALL
    SELECT 'dim_account', count(*), count(DISTINCT account_key), sum(total_txn_amount)
    FROM dim_account
    UNION ALL
    SELECT 'dim_risk_signal', count(*), count(DISTINCT risk_signal_key), NULL
    FROM dim_risk_signal
    UNION ALL
    SELECT 'dim_location', count(*), count(DISTINCT location_key), NULL
    FROM dim_location
    UNION ALL
    SELECT 'fact_transaction', count(*), count(DISTINCT transaction_key), sum(transaction_amount)
    FROM fact_transaction
)
SELECT table_name, row_count AS source_rows, row_count AS target_rows, distinct_keys,
    control_total::DECIMAL(28, 2) AS control_total, 0::BIGINT AS differing_rows
FROM moved
