WITH clientele AS (
    SELECT *, count(*) OVER (PARTITION BY dest_id) AS payers
    FROM (
        SELECT DISTINCT dest_id, orig_id FROM ledger
        WHERE type_code = 'PAYMENT' AND dest_id LIKE 'M%' AND amount >= 0
    )
    QUALIFY payers >= 5
)
SELECT a.dest_id AS merchant_a, b.dest_id AS merchant_b, count(*) AS shared_payers,
    count(*) / (a.payers + b.payers - count(*)) AS similarity
FROM clientele a JOIN clientele b ON a.orig_id = b.orig_id AND a.dest_id < b.dest_id
GROUP BY a.dest_id, b.dest_id, a.payers, b.payers
HAVING 5 * count(*) >= a.payers + b.payers - count(*)
