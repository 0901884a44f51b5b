WITH lookups (fact_column, value, found, transaction_amount, is_fraud) AS (
    SELECT 'date_key', f.date_key, d.date_key,
        transaction_amount, is_fraud
    FROM fact_transaction f
    LEFT JOIN dim_date d ON d.date_key = f.date_key
    UNION ALL
    SELECT 'transaction_type_key', f.transaction_type_key, d.transaction_type_key,
        transaction_amount, is_fraud
    FROM fact_transaction f
    LEFT JOIN dim_transaction_type d ON d.transaction_type_key = f.transaction_type_key
    UNION ALL
    SELECT 'orig_account_key', f.orig_account_key, d.account_key,
        transaction_amount, is_fraud
    FROM fact_transaction f
    LEFT JOIN dim_account d ON d.account_key = f.orig_account_key
    UNION ALL
    SELECT 'dest_account_key', f.dest_account_key, d.account_key,
        transaction_amount, is_fraud
    FROM fact_transaction f
    LEFT JOIN dim_account d ON d.account_key = f.dest_account_key
    UNION ALL
    SELECT 'risk_signal_key', f.risk_signal_key, d.risk_signal_key,
        transaction_amount, is_fraud
    FROM fact_transaction f
    LEFT JOIN dim_risk_signal d ON d.risk_signal_key = f.risk_signal_key
    UNION ALL
    SELECT 'location_key', f.location_key, d.location_key,
        transaction_amount, is_fraud
    FROM fact_transaction f
    LEFT JOIN dim_location d ON d.location_key = f.location_key
), judged AS (SELECT *, value IS NOT NULL AND found IS NULL AS is_orphan FROM lookups)
SELECT fact_column, count(is_orphan) FILTER (value IS NULL) AS null_rows,
    count(*) FILTER (is_orphan) AS orphan_rows,
    count(DISTINCT value) FILTER (is_orphan) AS orphan_keys,
    coalesce(sum(transaction_amount) FILTER (is_orphan), 0) AS orphan_amount,
    count(*) FILTER (is_orphan AND is_fraud = 1) AS orphan_frauds
FROM unnest([
    'date_key', 'transaction_type_key', 'orig_account_key', 'dest_account_key',
    'risk_signal_key', 'location_key'
]) AS audited (fact_column)
LEFT JOIN judged USING (fact_column)
GROUP BY ALL
