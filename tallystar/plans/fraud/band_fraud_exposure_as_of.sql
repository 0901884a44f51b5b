WITH placed AS (
    SELECT f.is_fraud, f.orig_account_key, valid.*
    FROM (SELECT *, row_number() OVER () AS fact FROM fact_transaction) f
    JOIN dim_date USING (date_key)
    JOIN dim_account named ON named.account_key = f.orig_account_key
    JOIN dim_account valid ON valid.account_id = named.account_id
        AND valid.effective_from_date <= calendar_date AND calendar_date < valid.effective_to_date
    QUALIFY row_number() OVER (PARTITION BY fact ORDER BY valid.effective_from_date DESC) = 1
), bands AS (
    SELECT activity_band, count(DISTINCT account_id) AS accounts, count(*) AS facts,
        count(*) FILTER (orig_account_key <> account_key) AS miskeyed_count,
        count(*) FILTER (is_fraud = 1) AS frauds
    FROM placed GROUP BY ALL
)
SELECT activity_band, accounts, facts AS transaction_count, miskeyed_count,
    frauds AS fraud_txn_count,
    ((2000000 * frauds::HUGEINT + facts) // nullif(2 * facts, 0)
        * 0.0001)::DECIMAL(7, 4) AS fraud_rate_pct
FROM bands
