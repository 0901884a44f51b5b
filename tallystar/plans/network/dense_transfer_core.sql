WITH RECURSIVE transfers AS (
    SELECT DISTINCT * FROM ledger
    WHERE type_code = 'TRANSFER' AND orig_id <> dest_id AND amount >= 0
), ends AS (
    SELECT orig_id AS account_id, dest_id AS partner, is_fraud FROM transfers
    UNION ALL SELECT dest_id, orig_id, is_fraud FROM transfers
), peeled (account_id, partners) USING KEY (account_id) AS (
    SELECT account_id, count(DISTINCT partner) AS partners FROM ends
    GROUP BY ALL HAVING partners < 3
    UNION ALL
    SELECT e.account_id, count(DISTINCT partner) FILTER (gone.account_id IS NULL) AS remaining
    FROM ends e LEFT JOIN recurring.peeled gone ON gone.account_id = e.partner
    WHERE e.account_id NOT IN (SELECT account_id FROM recurring.peeled)
    GROUP BY ALL HAVING remaining < 3
)
SELECT account_id,
    count(DISTINCT partner) FILTER (partner NOT IN (SELECT account_id FROM peeled))
        AS core_partners,
    count(DISTINCT partner) AS all_partners, count(*) FILTER (is_fraud) AS fraud_transfers
FROM ends ANTI JOIN peeled USING (account_id)
GROUP BY account_id
