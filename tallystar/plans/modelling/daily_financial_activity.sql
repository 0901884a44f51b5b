WITH day_keys AS (
    SELECT calendar_date, arg_min(date_key, step_number) AS activity_date_key
    FROM dim_date GROUP BY ALL
), grouped AS (
    SELECT calendar_date, transaction_type_key, count(*) AS facts,
        sum(coalesce(transaction_amount, 0)) AS total_amount, count(transaction_amount) AS known,
        list(transaction_amount ORDER BY transaction_amount)
            FILTER (transaction_amount IS NOT NULL) AS amounts,
        count(DISTINCT orig_account_key) AS distinct_orig_accounts,
        count(DISTINCT dest_account_key) AS distinct_dest_accounts,
        count(*) FILTER (is_fraud = 1) AS fraud_count,
        coalesce(sum(transaction_amount) FILTER (is_fraud = 1), 0) AS fraud_amount,
        count(*) FILTER (is_flagged_fraud = 1) AS flagged_count
    FROM fact_transaction JOIN dim_date USING (date_key)
    GROUP BY ALL
), centred AS (
    SELECT *, (total_amount::DECIMAL(34, 2) * 100)::HUGEINT AS cents,
        (amounts[(len(amounts) + 1) // 2]::DECIMAL(34, 2) * 100)::HUGEINT
            + (amounts[len(amounts) // 2 + 1]::DECIMAL(34, 2) * 100)::HUGEINT AS middles
    FROM grouped
)
SELECT activity_date_key, transaction_type_key, facts AS transaction_count, total_amount,
    (sign(cents) * sign(known) * ((2 * abs(cents) + abs(known)) // nullif(2 * abs(known), 0))
        * 0.01)::DECIMAL(18, 2) AS avg_amount,
    ((middles + sign(middles)) // 2 * 0.01)::DECIMAL(18, 2) AS median_amount,
    amounts[-1] AS max_amount, distinct_orig_accounts, distinct_dest_accounts,
    fraud_count, fraud_amount, flagged_count,
    ((200000000 * fraud_count::HUGEINT + facts) // nullif(2 * facts, 0)
        * 0.000001)::DECIMAL(15, 6) AS fraud_rate_pct
FROM centred JOIN day_keys USING (calendar_date)
