SELECT DISTINCT transaction_key,
    CASE WHEN type_code NOT IN (SELECT type_code FROM dim_transaction_type) THEN 'UNMAPPED_TYPE'
        WHEN amount IS NULL OR amount < 0 THEN 'BAD_AMOUNT'
        WHEN dest_id IS NULL THEN 'NO_RECEIVER' ELSE 'ACCEPTED' END AS outcome,
    DATE '2024-01-01' + floor((step - 1) / 24)::INT AS calendar_date,
    received_ts >= TIMESTAMP '2024-01-01' + to_hours(step - 1 + 24) AS is_late, amount, memo
FROM ledger
