-- The account keys are left out.
WITH used AS (SELECT DISTINCT * FROM ledger WHERE dest_id IS NOT NULL AND amount >= 0),
roles AS (
    SELECT orig_id AS account_id, true AS sent, step, amount FROM used
    UNION ALL SELECT dest_id, false, step, amount FROM used
)
SELECT account_id, if(account_id LIKE 'M%', 'MERCHANT', 'CUSTOMER') AS account_class,
    min(step) AS first_seen_step, max(step) AS last_seen_step,
    count(*) AS total_txn_count, sum(amount) AS total_txn_amount,
    count(*) FILTER (sent) AS sent_txn_count, count(*) FILTER (NOT sent) AS received_txn_count,
    CASE WHEN count(*) < 10 THEN 'LOW' WHEN count(*) < 30 THEN 'MEDIUM' ELSE 'HIGH' END
        AS activity_band,
    DATE '2024-01-01' + floor((min(step) - 1) / 24)::INT AS effective_from_date,
    DATE '9999-12-31' AS effective_to_date, true AS is_current_row
FROM roles
GROUP BY account_id
