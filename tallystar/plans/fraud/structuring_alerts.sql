WITH used AS (SELECT DISTINCT * FROM ledger WHERE dest_id IS NOT NULL AND amount >= 0)
SELECT orig_id, DATE '2024-01-01' + floor((step - 1) / 24)::INT AS calendar_date,
    count(*) AS near_count, sum(amount) AS near_amount, count(DISTINCT dest_id) AS receivers,
    min(step) AS first_step, max(step) AS last_step
FROM used
WHERE type_code IN ('TRANSFER', 'CASH_OUT') AND amount >= 135 AND amount < 150
GROUP BY ALL
HAVING count(*) >= 3
