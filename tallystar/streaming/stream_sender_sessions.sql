WITH used AS (SELECT DISTINCT * FROM ledger WHERE dest_id IS NOT NULL AND amount >= 0),
gaps AS (
    SELECT *, step - lag(step) OVER (PARTITION BY orig_id ORDER BY step) AS gap FROM used
), numbered AS (
    SELECT *, count(*) FILTER (gap > 6) OVER (PARTITION BY orig_id ORDER BY step) AS burst FROM gaps
)
SELECT orig_id, min(step) AS first_step, max(step) AS last_step, count(*) AS transaction_count,
    sum(amount) AS total_amount, count(DISTINCT dest_id) AS receivers
FROM numbered
GROUP BY orig_id, burst
