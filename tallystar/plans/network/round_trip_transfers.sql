WITH transfers AS (
    SELECT DISTINCT * FROM ledger
    WHERE type_code = 'TRANSFER' AND orig_id <> dest_id AND amount >= 0
)
SELECT a.transaction_key AS first_key, b.transaction_key AS second_key,
    c.transaction_key AS third_key, a.orig_id AS origin_id, c.step - a.step AS elapsed_hours,
    least(a.amount, b.amount, c.amount) AS smallest_amount
FROM transfers a
JOIN transfers b ON b.orig_id = a.dest_id
JOIN transfers c ON c.orig_id = b.dest_id AND c.dest_id = a.orig_id
WHERE [a.step, a.transaction_key] < [b.step, b.transaction_key]
    AND [b.step, b.transaction_key] < [c.step, c.transaction_key]
    AND c.step - a.step <= 72
