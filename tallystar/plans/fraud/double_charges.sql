WITH used AS (SELECT DISTINCT * FROM ledger WHERE dest_id IS NOT NULL AND amount >= 0)
SELECT transaction_key, lag(transaction_key) OVER charge AS previous_transaction_key,
    orig_id, dest_id, amount, step
FROM used
WHERE type_code = 'PAYMENT' AND amount > 0
WINDOW charge AS (PARTITION BY orig_id, dest_id, amount ORDER BY step, transaction_key)
QUALIFY step - lag(step) OVER charge <= 1
