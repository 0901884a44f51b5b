WITH used AS (SELECT DISTINCT * FROM ledger WHERE dest_id IS NOT NULL AND amount >= 0),
entries AS (
    SELECT orig_id AS account_id, orig_after AS balance, 0 AS side, step, transaction_key, amount
    FROM used
    UNION ALL SELECT dest_id, dest_after, 1, step, transaction_key, amount FROM used
)
SELECT account_id, count(*) FILTER (side = 0) AS sent_txn_count,
    count(*) FILTER (side = 1) AS received_txn_count, sum(amount) AS total_txn_amount,
    CASE WHEN count(*) < 10 THEN 'LOW' WHEN count(*) < 30 THEN 'MEDIUM' ELSE 'HIGH' END
        AS activity_band,
    max(step) AS last_seen_step,
    last(transaction_key ORDER BY step, transaction_key, side) AS last_transaction_key,
    last(balance ORDER BY step, transaction_key, side) AS last_balance
FROM entries
GROUP BY ALL
