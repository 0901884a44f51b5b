WITH used AS (SELECT DISTINCT * FROM ledger WHERE dest_id IS NOT NULL AND amount >= 0),
payments AS (
    SELECT orig_id, amount,
        date_trunc('week', DATE '2024-01-01' + floor((step - 1) / 24)::INT)::DATE AS week,
        min(week) OVER (PARTITION BY orig_id) AS cohort_week
    FROM used WHERE type_code = 'PAYMENT'
), cohorts AS (
    SELECT cohort_week, count(DISTINCT orig_id) AS cohort_size FROM payments GROUP BY ALL
), activity AS (
    SELECT cohort_week, (week - cohort_week) // 7 AS weeks_since,
        count(DISTINCT orig_id) AS active_payers, sum(amount) AS paid_amount
    FROM payments GROUP BY ALL
)
SELECT cohort_week, weeks_since, cohort_size, active_payers, paid_amount,
    ((20000 * active_payers::HUGEINT + cohort_size) // nullif(2 * cohort_size, 0)
        * 0.01)::DECIMAL(5, 2) AS retention_pct
FROM activity JOIN cohorts USING (cohort_week)
