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
), staged AS (
    SELECT *, coalesce(greatest(
        abs(transaction_amount), abs(orig_balance_before), abs(orig_balance_after),
        abs(dest_balance_before), abs(dest_balance_after), abs(orig_balance_delta),
        abs(dest_balance_delta), abs(orig_ledger_variance), abs(dest_ledger_variance)
    ) >= 10000000000000000, false) AS overflows
    FROM rounded
), winners AS (
    SELECT * FROM staged WHERE NOT overflows
    QUALIFY staged_id = max(staged_id) OVER (PARTITION BY transaction_key)
)
SELECT w.transaction_key, w.staged_id, count(f.transaction_key) AS stored_rows,
    CASE WHEN stored_rows = 0 THEN 'INSERT' WHEN stored_rows = 1 AND bool_and(
        w.date_key IS NOT DISTINCT FROM f.date_key
        AND w.transaction_type_key IS NOT DISTINCT FROM f.transaction_type_key
        AND w.orig_account_key IS NOT DISTINCT FROM f.orig_account_key
        AND w.dest_account_key IS NOT DISTINCT FROM f.dest_account_key
        AND w.risk_signal_key IS NOT DISTINCT FROM f.risk_signal_key
        AND w.transaction_amount IS NOT DISTINCT FROM f.transaction_amount
        AND w.orig_balance_before IS NOT DISTINCT FROM f.orig_balance_before
        AND w.orig_balance_after IS NOT DISTINCT FROM f.orig_balance_after
        AND w.dest_balance_before IS NOT DISTINCT FROM f.dest_balance_before
        AND w.dest_balance_after IS NOT DISTINCT FROM f.dest_balance_after
        AND w.orig_balance_delta IS NOT DISTINCT FROM f.orig_balance_delta
        AND w.dest_balance_delta IS NOT DISTINCT FROM f.dest_balance_delta
        AND w.orig_ledger_variance IS NOT DISTINCT FROM f.orig_ledger_variance
        AND w.dest_ledger_variance IS NOT DISTINCT FROM f.dest_ledger_variance
        AND w.balance_drain_ratio IS NOT DISTINCT FROM f.balance_drain_ratio
        AND w.is_fraud IS NOT DISTINCT FROM (f.is_fraud <> 0)
        AND w.is_flagged_fraud IS NOT DISTINCT FROM (f.is_flagged_fraud <> 0)
        AND w.is_account_emptied IS NOT DISTINCT FROM (f.is_account_emptied <> 0)
    ) THEN 'UNCHANGED' ELSE 'UPDATE' END AS merge_action,
    w.transaction_amount, w.is_fraud
FROM winners w LEFT JOIN fact_transaction f ON f.transaction_key = w.transaction_key
GROUP BY w.transaction_key, w.staged_id, w.transaction_amount, w.is_fraud
