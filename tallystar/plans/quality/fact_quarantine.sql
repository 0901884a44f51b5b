WITH checked AS (
    SELECT transaction_key, dw_load_ts, transaction_amount,
        count(*) OVER (PARTITION BY transaction_key) AS copies,
        nullif(concat_ws(',',
            if(transaction_key IS NULL, 'transaction_key', NULL),
            if(date_key IS NULL, 'date_key', NULL),
            if(transaction_type_key IS NULL, 'transaction_type_key', NULL),
            if(orig_account_key IS NULL, 'orig_account_key', NULL),
            if(dest_account_key IS NULL, 'dest_account_key', NULL),
            if(risk_signal_key IS NULL, 'risk_signal_key', NULL),
            if(location_key IS NULL, 'location_key', NULL),
            if(transaction_amount IS NULL, 'transaction_amount', NULL),
            if(orig_balance_before IS NULL, 'orig_balance_before', NULL),
            if(orig_balance_after IS NULL, 'orig_balance_after', NULL),
            if(dest_balance_before IS NULL, 'dest_balance_before', NULL),
            if(dest_balance_after IS NULL, 'dest_balance_after', NULL),
            if(orig_balance_delta IS NULL, 'orig_balance_delta', NULL),
            if(dest_balance_delta IS NULL, 'dest_balance_delta', NULL),
            if(orig_ledger_variance IS NULL, 'orig_ledger_variance', NULL),
            if(dest_ledger_variance IS NULL, 'dest_ledger_variance', NULL),
            if(is_fraud IS NULL, 'is_fraud', NULL),
            if(is_flagged_fraud IS NULL, 'is_flagged_fraud', NULL),
            if(is_account_emptied IS NULL, 'is_account_emptied', NULL),
            if(dw_load_ts IS NULL, 'dw_load_ts', NULL)
        ), '') AS null_columns
    FROM fact_transaction
)
SELECT transaction_key, dw_load_ts, transaction_amount,
    concat_ws(',', if(copies > 1, 'DUPLICATE_KEY', NULL),
        if(null_columns IS NOT NULL, 'NULL_REQUIRED', NULL),
        if(transaction_amount < 0, 'NEGATIVE_AMOUNT', NULL)) AS reasons,
    null_columns
FROM checked
WHERE reasons <> ''
