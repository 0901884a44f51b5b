WITH entries AS (
    SELECT transaction_key, 'ORIG' AS side, orig_id AS account_id, step,
        orig_before AS balance_before, orig_after AS balance_after
    FROM ledger
    UNION
    SELECT transaction_key, 'DEST', dest_id, step, dest_before, dest_after FROM ledger
)
SELECT transaction_key, side, account_id, step,
    lag(transaction_key) OVER account AS previous_transaction_key,
    lag(balance_after) OVER account AS previous_after, balance_before,
    balance_before::DECIMAL(20, 2) - previous_after AS difference
FROM entries
WHERE account_id NOT LIKE 'M%'
WINDOW account AS (PARTITION BY account_id ORDER BY step, transaction_key, side DESC)
QUALIFY balance_before <> previous_after
