WITH RECURSIVE transfers AS (
    SELECT DISTINCT * FROM ledger
    WHERE type_code = 'TRANSFER' AND orig_id <> dest_id AND amount >= 0
), links AS (
    SELECT orig_id AS account_id, dest_id AS partner FROM transfers
    UNION SELECT dest_id, orig_id FROM transfers
), reached (account_id, hops, nearest_suspect_id) USING KEY (account_id) AS (
    SELECT DISTINCT dest_id, 0, dest_id FROM transfers WHERE is_fraud
    UNION ALL
    SELECT partner, min(hops) + 1, min(nearest_suspect_id)
    FROM reached JOIN links USING (account_id)
    WHERE partner NOT IN (SELECT account_id FROM recurring.reached)
    GROUP BY partner
)
SELECT * FROM reached
