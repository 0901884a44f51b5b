WITH codes AS (SELECT type_code, count(DISTINCT transaction_key) AS uses FROM ledger GROUP BY ALL)
SELECT type_code,
    CASE WHEN type_name IS NULL THEN 'UNMAPPED' WHEN uses IS NULL THEN 'UNUSED' ELSE 'MAPPED' END
        AS status,
    transaction_type_key, type_name, fund_direction, counterparty_class,
    is_fraud_capable = 1 AS is_fraud_capable, is_revenue_bearing = 1 AS is_revenue_bearing,
    coalesce(uses, 0) AS transaction_count
FROM codes FULL JOIN dim_transaction_type USING (type_code)
