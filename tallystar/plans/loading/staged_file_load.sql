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
), files AS (
    SELECT source_file, count(*) AS staged_rows, sum(transaction_amount) AS amount,
        count(*) FILTER (overflows OR has_null OR transaction_amount < 0) AS bad_rows
    FROM (
        SELECT *,
            date_key IS NULL OR transaction_type_key IS NULL OR orig_account_key IS NULL
            OR dest_account_key IS NULL OR risk_signal_key IS NULL
            OR transaction_amount IS NULL OR orig_balance_before IS NULL
            OR orig_balance_after IS NULL OR dest_balance_before IS NULL
            OR dest_balance_after IS NULL OR orig_balance_delta IS NULL
            OR dest_balance_delta IS NULL OR orig_ledger_variance IS NULL
            OR dest_ledger_variance IS NULL OR is_fraud IS NULL
            OR is_flagged_fraud IS NULL OR is_account_emptied IS NULL AS has_null
        FROM staged
    )
    GROUP BY ALL
)
SELECT source_file, staged_rows, bad_rows, if(bad_rows = 0, 'LOADED', 'FAILED') AS status,
    if(bad_rows = 0, staged_rows, 0) AS rows_loaded, if(bad_rows = 0, amount, 0) AS amount_loaded
FROM files
