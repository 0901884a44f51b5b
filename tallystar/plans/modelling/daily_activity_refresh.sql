WITH grouped AS (
    SELECT calendar_date, transaction_type_key,
        CASE WHEN max(f.dw_load_ts) < TIMESTAMP '2024-02-15' THEN 'KEPT'
            WHEN min(f.dw_load_ts) >= TIMESTAMP '2024-02-15' THEN 'INSERTED'
            ELSE 'UPDATED' END AS refresh_action,
        count(*) AS transaction_count, sum(coalesce(transaction_amount, 0)) AS total_amount,
        list(transaction_amount ORDER BY transaction_amount)
            FILTER (transaction_amount IS NOT NULL) AS amounts,
        count(DISTINCT orig_account_key) AS distinct_orig_accounts
    FROM fact_transaction f JOIN dim_date USING (date_key)
    GROUP BY ALL
), centred AS (
    SELECT *, (amounts[(len(amounts) + 1) // 2]::DECIMAL(34, 2) * 100)::HUGEINT
            + (amounts[len(amounts) // 2 + 1]::DECIMAL(34, 2) * 100)::HUGEINT AS middles
    FROM grouped
)
SELECT calendar_date, transaction_type_key, refresh_action, transaction_count, total_amount,
    ((middles + sign(middles)) // 2 * 0.01)::DECIMAL(18, 2) AS median_amount, distinct_orig_accounts
FROM centred
