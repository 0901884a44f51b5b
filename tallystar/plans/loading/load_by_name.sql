-- The load time is left out.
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
)
SELECT staged_id, transaction_key, date_key, transaction_type_key, orig_account_key,
    dest_account_key, risk_signal_key, -1 AS location_key, transaction_amount,
    orig_balance_before, orig_balance_after, dest_balance_before, dest_balance_after,
    orig_balance_delta, dest_balance_delta, orig_ledger_variance, dest_ledger_variance,
    balance_drain_ratio, is_fraud, is_flagged_fraud, is_account_emptied
FROM staged
QUALIFY NOT bool_or(overflows) OVER (PARTITION BY source_file)
