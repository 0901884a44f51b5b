WITH RECURSIVE transfers AS (
    SELECT DISTINCT * FROM ledger
    WHERE type_code = 'TRANSFER' AND orig_id <> dest_id AND amount >= 0
), links AS (
    SELECT orig_id AS account_id, dest_id AS partner FROM transfers WHERE is_fraud
    UNION SELECT dest_id, orig_id FROM transfers WHERE is_fraud
), reachable AS (
    SELECT account_id, account_id AS other FROM links
    UNION
    SELECT r.account_id, l.partner FROM reachable r JOIN links l ON l.account_id = r.other
), members AS (
    SELECT account_id, min(other) AS ring_id, count(*) AS ring_size FROM reachable GROUP BY ALL
), rings AS (
    SELECT ring_id, count(*) AS ring_transfers, sum(amount) AS ring_amount
    FROM transfers JOIN members ON account_id = orig_id WHERE is_fraud GROUP BY ALL
)
SELECT * FROM members JOIN rings USING (ring_id)
