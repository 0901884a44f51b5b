WITH RECURSIVE moves AS (
    SELECT DISTINCT * FROM ledger
    WHERE dest_id IS NOT NULL AND amount > 0 AND type_code IN ('TRANSFER', 'CASH_OUT')
), continuations AS (
    SELECT a.transaction_key, b.transaction_key AS next_key
    FROM moves a JOIN moves b ON b.orig_id = a.dest_id
    WHERE a.type_code = 'TRANSFER' AND b.step - a.step <= 24
        AND [b.step, b.transaction_key] > [a.step, a.transaction_key]
        AND b.amount::DECIMAL(24, 2) BETWEEN 0.9 * a.amount::DECIMAL(24, 2) AND a.amount
), trails AS (
    SELECT transaction_key AS origin_key, transaction_key, 0 AS hops
    FROM moves WHERE type_code = 'TRANSFER' AND is_fraud
    UNION
    SELECT origin_key, next_key, hops + 1 FROM trails JOIN continuations USING (transaction_key)
)
SELECT origin_key, transaction_key, min(hops) AS hops, dest_id, amount,
    type_code = 'CASH_OUT' AS is_cash_out
FROM trails JOIN moves USING (transaction_key)
WHERE hops > 0
GROUP BY ALL
