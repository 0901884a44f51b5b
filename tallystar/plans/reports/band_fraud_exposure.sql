WITH bands AS (
    SELECT activity_band, count(DISTINCT account_key) AS accounts, count(*) AS sent,
        count(*) FILTER (is_fraud = 1) AS frauds
    FROM fact_transaction JOIN dim_account ON account_key = orig_account_key
    WHERE is_current_row = 1
    GROUP BY ALL
)
SELECT activity_band, accounts, frauds AS fraud_txn_count,
    ((2000000 * frauds::HUGEINT + sent) // nullif(2 * sent, 0)
        * 0.0001)::DECIMAL(7, 4) AS fraud_rate_pct
FROM bands
ORDER BY fraud_rate_pct DESC
