WITH used AS (SELECT DISTINCT * FROM ledger WHERE dest_id IS NOT NULL AND amount >= 0)
SELECT t.transaction_key, t.orig_id, t.step,
    count(*) FILTER (e.step >= t.step - 24) AS recent_count,
    coalesce(sum(e.amount) FILTER (e.step >= t.step - 24), 0) AS recent_amount,
    count(DISTINCT e.dest_id) FILTER (e.step >= t.step - 24) AS recent_receivers,
    t.step - max(e.step) AS hours_since_last,
    count(*) FILTER (e.dest_id = t.dest_id) = 0 AS is_new_receiver
FROM used t LEFT JOIN used e ON e.orig_id = t.orig_id AND e.step < t.step
GROUP BY t.transaction_key, t.orig_id, t.step
