WITH judged AS (
    SELECT DISTINCT *, DATE '2024-01-01' + floor((step - 1) / 24)::INT AS day, coalesce(
        type_code IN (SELECT type_code FROM dim_transaction_type) AND amount >= 0
        AND dest_id IS NOT NULL AND is_fraud IS NOT NULL AND is_flagged_fraud IS NOT NULL
        AND orig_before IS NOT NULL AND orig_after IS NOT NULL
        AND dest_before IS NOT NULL AND dest_after IS NOT NULL
        AND greatest(
            abs(orig_delta), abs(dest_delta), abs(orig_delta + moved), abs(dest_delta - moved)
        ) < 10000000000000000, false) AS is_accepted
    FROM (
        SELECT *, orig_after::DECIMAL(28, 2) - orig_before AS orig_delta,
            dest_after::DECIMAL(28, 2) - dest_before AS dest_delta,
            if(type_code IN (
                SELECT type_code FROM dim_transaction_type WHERE fund_direction = 'IN'
            ), -amount, amount) AS moved
        FROM ledger
    )
), accepted AS (SELECT * FROM judged WHERE is_accepted)
SELECT 'fact_transaction' AS table_name, count(*) AS row_count,
    coalesce(sum(amount), 0) AS total_amount
FROM accepted
UNION ALL SELECT 'dim_date', coalesce(24 * (max(day) - min(day) + 1), 0), NULL FROM accepted
UNION ALL SELECT 'dim_transaction_type', count(DISTINCT type_code), NULL FROM accepted
UNION ALL SELECT 'dim_account', count(DISTINCT id), coalesce(sum(amount), 0)
FROM (SELECT unnest([orig_id, dest_id]) AS id, amount FROM accepted)
UNION ALL SELECT 'dim_risk_signal', 16, NULL
UNION ALL SELECT 'dim_location', 1 + count(*), NULL FROM dim_location WHERE location_key <> -1
UNION ALL
SELECT 'fact_daily_financial_activity', count(DISTINCT (day, type_code)), coalesce(sum(amount), 0)
FROM accepted
UNION ALL SELECT 'fact_merchant_revenue', count(DISTINCT (day, dest_id)), coalesce(sum(amount), 0)
FROM accepted JOIN dim_transaction_type USING (type_code)
WHERE is_revenue_bearing = 1 AND dest_id LIKE 'M%'
UNION ALL SELECT 'rejected', count(*), NULL FROM judged WHERE NOT is_accepted
