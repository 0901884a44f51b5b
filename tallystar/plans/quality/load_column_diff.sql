WITH rounded AS (
    SELECT * REPLACE (
        round(transaction_amount, 2) AS transaction_amount,
        round(orig_balance_before, 2) AS orig_balance_before,
        round(orig_balance_after, 2) AS orig_balance_after,
        round(dest_balance_before, 2) AS dest_balance_before,
        round(dest_balance_after, 2) AS dest_balance_after,
        round(orig_balance_delta, 2) AS orig_balance_delta,
        round(dest_balance_delta, 2) AS dest_balance_delta,
        round(orig_ledger_variance, 2) AS orig_ledger_variance,
        round(dest_ledger_variance, 2) AS dest_ledger_variance,
        is_fraud <> 0 AS is_fraud,
        is_flagged_fraud <> 0 AS is_flagged_fraud,
        is_account_emptied <> 0 AS is_account_emptied
    )
    FROM staged_facts
), sides AS (
    SELECT 'staged' AS side, * EXCLUDE (staged_id, source_file, operator_note) FROM rounded
    UNION ALL BY NAME
    SELECT 'loaded' AS side, * EXCLUDE (location_key, dw_load_ts) REPLACE (
        is_fraud <> 0 AS is_fraud, is_flagged_fraud <> 0 AS is_flagged_fraud,
        is_account_emptied <> 0 AS is_account_emptied
    )
    FROM fact_transaction
), cells AS (
    FROM (
        SELECT side, transaction_key, COLUMNS(* EXCLUDE (side, transaction_key))::DECIMAL(38, 6)
        FROM sides
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (side, transaction_key))))
), pairs AS (
    SELECT column_name, transaction_key, s.value AS staged, l.value AS loaded
    FROM cells s JOIN cells l USING (transaction_key, column_name)
    WHERE s.side = 'staged' AND l.side = 'loaded'
)
SELECT column_name, count(transaction_key) AS compared_pairs,
    count(*) FILTER (staged IS DISTINCT FROM loaded) AS mismatches,
    count(*) FILTER ((staged IS NULL) <> (loaded IS NULL)) AS null_mismatches,
    min(transaction_key) FILTER (staged IS DISTINCT FROM loaded) AS first_transaction_key
FROM unnest([
    'date_key', 'transaction_type_key', 'orig_account_key', 'dest_account_key',
    'risk_signal_key', 'transaction_amount', 'orig_balance_before', 'orig_balance_after',
    'dest_balance_before', 'dest_balance_after', 'orig_balance_delta', 'dest_balance_delta',
    'orig_ledger_variance', 'dest_ledger_variance', 'balance_drain_ratio', 'is_fraud',
    'is_flagged_fraud', 'is_account_emptied'
]) AS compared (column_name)
LEFT JOIN pairs USING (column_name)
GROUP BY ALL
