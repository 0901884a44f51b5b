WITH used AS (SELECT DISTINCT * FROM ledger WHERE dest_id IS NOT NULL AND amount >= 0)
SELECT dest_id AS merchant_id,
    TIMESTAMP '2024-01-01' + to_hours(6 * (floor((step - 1) / 6)::BIGINT - back)) AS window_start,
    count(*) AS payment_count, sum(amount) AS gross_revenue, max(amount) AS max_ticket_value
FROM (SELECT *, unnest(range(4)) AS back FROM used)
WHERE type_code = 'PAYMENT' AND dest_id LIKE 'M%'
GROUP BY ALL
