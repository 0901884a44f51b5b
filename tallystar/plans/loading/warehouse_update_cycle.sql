WITH loaded AS (
    SELECT transaction_key, date_key, transaction_amount AS amount, is_fraud <> 0 AS is_fraud
    FROM fact_transaction
), appended AS (
    SELECT DISTINCT transaction_key, TIMESTAMP '2024-01-01' + INTERVAL (step - 1) HOUR AS moment,
        amount, is_fraud
    FROM ledger
    WHERE transaction_key NOT IN (SELECT transaction_key FROM loaded)
        AND type_code IN (SELECT type_code FROM dim_transaction_type) AND amount >= 0
        AND COLUMNS(* EXCLUDE (location_id, memo)) IS NOT NULL
), incremented AS (
    FROM loaded
    UNION ALL
    SELECT transaction_key, strftime(moment, '%Y%m%d%H')::BIGINT, amount, is_fraud FROM appended
), winners AS (
    SELECT transaction_key, date_key, round(transaction_amount, 2), is_fraud <> 0
    FROM staged_facts
    WHERE coalesce(abs(round(COLUMNS('amount|before|after|delta|variance'), 2)), 0)
        < 10000000000000000
    QUALIFY staged_id = max(staged_id) OVER (PARTITION BY transaction_key)
), backfilled AS (
    FROM incremented ANTI JOIN winners USING (transaction_key) UNION ALL FROM winners
), changes AS (
    SELECT transaction_key, last(change_kind ORDER BY corrected_ts, correction_id) AS last_kind,
        last(new_amount ORDER BY corrected_ts, correction_id)
            FILTER (change_kind = 'AMEND' AND new_amount IS NOT NULL) AS new_amount,
        last(new_is_fraud <> 0 ORDER BY corrected_ts, correction_id)
            FILTER (change_kind = 'AMEND' AND new_is_fraud IS NOT NULL) AS new_label
    FROM fact_corrections WHERE change_kind IN ('AMEND', 'VOID') GROUP BY ALL
), states AS (
    SELECT 'LOAD' AS stage, * FROM loaded
    UNION ALL SELECT 'INCREMENT', * FROM incremented
    UNION ALL SELECT 'BACKFILL', * FROM backfilled
    UNION ALL
    SELECT 'CORRECT', transaction_key, date_key, coalesce(new_amount, amount),
        coalesce(new_label, is_fraud)
    FROM backfilled LEFT JOIN changes USING (transaction_key)
    WHERE last_kind IS DISTINCT FROM 'VOID'
), dated AS (
    SELECT *, date_key IN (SELECT date_key FROM dim_date) OR (
        stage <> 'LOAD' AND date_key % 100 < 24
        AND date_key // 100 IN (SELECT strftime(moment, '%Y%m%d')::BIGINT FROM appended)
    ) AS has_date
    FROM states
)
SELECT stage, count(transaction_key) AS fact_rows, coalesce(sum(amount), 0) AS total_amount,
    count(*) FILTER (is_fraud) AS fraud_count,
    coalesce(sum(amount) FILTER (has_date), 0) AS summary_amount,
    count(*) FILTER (is_fraud AND has_date) AS summary_frauds
FROM (VALUES ('LOAD'), ('INCREMENT'), ('BACKFILL'), ('CORRECT')) AS stages (stage)
LEFT JOIN dated USING (stage)
GROUP BY stage
