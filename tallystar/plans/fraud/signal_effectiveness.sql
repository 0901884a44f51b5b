WITH facts AS (
    SELECT type_code, coalesce(is_fraud = 1, false) AS fraud,
        [has_receiver_ledger_gap = 1, has_account_emptied = 1, is_off_hours = 1, is_high_value = 1]
            AS flags
    FROM fact_transaction
    JOIN dim_risk_signal USING (risk_signal_key)
    JOIN dim_transaction_type USING (transaction_type_key)
), signals AS (
    SELECT type_code, fraud, unnest(flags) AS fires, list_sum(flags::INT[]) = 1 AS single,
        unnest(['has_receiver_ledger_gap', 'has_account_emptied', 'is_off_hours', 'is_high_value'])
            AS signal_name
    FROM facts
), counts AS (
    SELECT type_code, signal_name, count(*) FILTER (fires) AS fired,
        count(*) FILTER (fires AND fraud) AS frauds_caught,
        count(*) FILTER (fires AND single AND fraud) AS sole_catches,
        count(*) FILTER (fires AND single AND NOT fraud) AS sole_false_alarms,
        count(*) FILTER (fraud) AS frauds
    FROM signals GROUP BY ALL
)
SELECT * EXCLUDE (frauds),
    ((20000 * frauds_caught::HUGEINT + fired) // nullif(2 * fired, 0)
        * 0.01)::DECIMAL(5, 2) AS precision_pct,
    ((20000 * frauds_caught::HUGEINT + frauds) // nullif(2 * frauds, 0)
        * 0.01)::DECIMAL(5, 2) AS recall_pct
FROM counts
