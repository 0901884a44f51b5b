SELECT transaction_key, f.dw_load_ts, transaction_amount AS stored_amount, amount AS ledger_amount,
    nullif(concat_ws(',',
        if(date_key <> strftime(TIMESTAMP '2024-01-01' + to_hours(step - 1), '%Y%m%d%H')::BIGINT,
            'date_key', NULL),
        if(t.type_code IS DISTINCT FROM l.type_code, 'type_code', NULL),
        if(transaction_amount IS DISTINCT FROM amount, 'transaction_amount', NULL),
        if(orig_balance_before IS DISTINCT FROM orig_before, 'orig_balance_before', NULL),
        if(orig_balance_after IS DISTINCT FROM orig_after, 'orig_balance_after', NULL),
        if(dest_balance_before IS DISTINCT FROM dest_before, 'dest_balance_before', NULL),
        if(dest_balance_after IS DISTINCT FROM dest_after, 'dest_balance_after', NULL),
        if((f.is_fraud <> 0) IS DISTINCT FROM l.is_fraud, 'is_fraud', NULL)
    ), '') AS differences
FROM fact_transaction f
JOIN (SELECT DISTINCT * FROM ledger) l USING (transaction_key)
LEFT JOIN dim_transaction_type t USING (transaction_type_key)
