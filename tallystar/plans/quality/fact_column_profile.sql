WITH cells AS (
    FROM (SELECT 1 AS one, COLUMNS(* EXCLUDE (dw_load_ts))::DECIMAL(26, 6) FROM fact_transaction)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (one))))
)
SELECT column_name, count(one) AS row_count, count(one) - count(value) AS null_count,
    count(*) FILTER (value = 0) AS zero_count, count(*) FILTER (value < 0) AS negative_count,
    count(DISTINCT value) AS distinct_count, min(value) AS min_value, max(value) AS max_value
FROM unnest([
    'transaction_key', 'date_key', 'transaction_type_key', 'orig_account_key',
    'dest_account_key', 'risk_signal_key', 'location_key', 'transaction_amount',
    'orig_balance_before', 'orig_balance_after', 'dest_balance_before', 'dest_balance_after',
    'orig_balance_delta', 'dest_balance_delta', 'orig_ledger_variance', 'dest_ledger_variance',
    'balance_drain_ratio', 'is_fraud', 'is_flagged_fraud', 'is_account_emptied'
]) AS profiled (column_name)
LEFT JOIN cells USING (column_name)
GROUP BY ALL
