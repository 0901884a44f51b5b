WITH roles AS (
    SELECT orig_account_key AS account_key, true AS sent, transaction_amount FROM fact_transaction
    UNION ALL SELECT dest_account_key, false, transaction_amount FROM fact_transaction
), actual AS (
    SELECT account_id, count(*) FILTER (sent) AS actual_sent,
        count(*) FILTER (NOT sent) AS actual_received,
        sum(coalesce(transaction_amount, 0)) AS actual_amount
    FROM dim_account LEFT JOIN roles USING (account_key)
    GROUP BY ALL
), latest AS (
    SELECT * FROM dim_account
    QUALIFY effective_from_date = max(effective_from_date) OVER (PARTITION BY account_id)
)
SELECT account_id, sent_txn_count AS stored_sent, actual_sent,
    received_txn_count AS stored_received, actual_received,
    total_txn_amount AS stored_amount, actual_amount
FROM latest JOIN actual USING (account_id)
WHERE (stored_sent = actual_sent AND stored_received = actual_received
    AND stored_amount = actual_amount) IS NOT TRUE
