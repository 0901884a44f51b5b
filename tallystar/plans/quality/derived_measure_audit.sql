WITH expected AS (
    SELECT *, if(fund_direction = 'IN', -transaction_amount, transaction_amount) AS moved,
        orig_balance_after::DECIMAL(20, 2) - orig_balance_before AS orig_delta,
        dest_balance_after::DECIMAL(20, 2) - dest_balance_before AS dest_delta
    FROM fact_transaction JOIN dim_transaction_type USING (transaction_type_key)
), measures (transaction_key, measure_name, stored_value, expected_value) AS (
    SELECT transaction_key, 'orig_balance_delta', orig_balance_delta, orig_delta FROM expected
    UNION ALL
    SELECT transaction_key, 'dest_balance_delta', dest_balance_delta, dest_delta FROM expected
    UNION ALL
    SELECT transaction_key, 'orig_ledger_variance', orig_ledger_variance, orig_delta + moved
    FROM expected
    UNION ALL
    SELECT transaction_key, 'dest_ledger_variance', dest_ledger_variance, dest_delta - moved
    FROM expected
)
SELECT * FROM measures WHERE stored_value IS DISTINCT FROM expected_value
