WITH used AS (SELECT DISTINCT * FROM ledger WHERE dest_id IS NOT NULL AND amount >= 0),
measured AS (
    SELECT *, if(fund_direction = 'IN', -amount, amount) AS moved,
        orig_after::DECIMAL(24, 2) - orig_before AS orig_delta,
        dest_after::DECIMAL(24, 2) - dest_before AS dest_delta,
        (amount::DECIMAL(34, 2) * 100)::HUGEINT * 1000000 AS micros,
        (orig_before::DECIMAL(34, 2) * 100)::HUGEINT AS held
    FROM used JOIN dim_transaction_type USING (type_code)
)
SELECT transaction_key,
    strftime(TIMESTAMP '2024-01-01' + to_hours(step - 1), '%Y%m%d%H')::BIGINT AS date_key,
    transaction_type_key, coalesce(location_key, -1) AS location_key, amount AS transaction_amount,
    try_cast(orig_delta AS DECIMAL(18, 2)) AS orig_balance_delta,
    try_cast(dest_delta AS DECIMAL(18, 2)) AS dest_balance_delta,
    try_cast(orig_delta + moved AS DECIMAL(18, 2)) AS orig_ledger_variance,
    try_cast(dest_delta - moved AS DECIMAL(18, 2)) AS dest_ledger_variance,
    try_cast(sign(held) * ((2 * micros + abs(held)) // nullif(2 * abs(held), 0)) * 0.000001
        AS DECIMAL(15, 6)) AS balance_drain_ratio,
    is_fraud, is_flagged_fraud,
    coalesce(orig_before > 0 AND orig_after = 0, false) AS is_account_emptied
FROM measured LEFT JOIN dim_location ON location_key = location_id
