WITH used AS (SELECT DISTINCT * FROM ledger WHERE dest_id IS NOT NULL AND amount >= 0),
victims AS (SELECT orig_id, min(step) AS fraud_step FROM used WHERE is_fraud GROUP BY ALL),
merchants AS (
    SELECT dest_id AS merchant_id, count(DISTINCT orig_id) AS payers,
        count(DISTINCT orig_id) FILTER (fraud_step - step BETWEEN 1 AND 168) AS exposed_victims
    FROM used LEFT JOIN victims USING (orig_id)
    WHERE type_code = 'PAYMENT' AND dest_id LIKE 'M%'
    GROUP BY ALL
)
SELECT *,
    ((20000 * exposed_victims::HUGEINT + payers) // nullif(2 * payers, 0)
        * 0.01)::DECIMAL(5, 2) AS victim_pct,
    rank() OVER (ORDER BY victim_pct DESC) AS suspicion_rank
FROM merchants
WHERE exposed_victims >= 3
