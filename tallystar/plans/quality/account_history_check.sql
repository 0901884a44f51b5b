WITH versions AS (
    SELECT *, effective_to_date <= effective_from_date AS is_empty, (
        SELECT max(e.effective_to_date) FROM dim_account e
        WHERE e.account_id = a.account_id AND e.effective_from_date < a.effective_from_date
            AND e.effective_to_date > e.effective_from_date
    ) AS earlier_end
    FROM dim_account a
)
SELECT account_id, count(*) AS version_count, count(*) FILTER (is_current_row = 1) AS current_rows,
    count(*) FILTER (is_empty) AS empty_intervals,
    count(*) FILTER (NOT is_empty AND effective_from_date < earlier_end) AS overlap_count,
    count(*) FILTER (NOT is_empty AND effective_from_date > earlier_end) AS gap_count
FROM versions
GROUP BY account_id
HAVING current_rows <> 1 OR empty_intervals > 0 OR overlap_count > 0 OR gap_count > 0
