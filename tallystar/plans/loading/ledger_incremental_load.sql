WITH judged AS (
    SELECT DISTINCT *, DATE '2024-01-01' + floor((step - 1) / 24)::INT AS calendar_date, CASE
        WHEN transaction_key IN (SELECT transaction_key FROM fact_transaction) THEN 'already_loaded'
        WHEN coalesce(
            type_code IN (SELECT type_code FROM dim_transaction_type) AND amount >= 0
            AND dest_id IS NOT NULL AND is_fraud IS NOT NULL AND is_flagged_fraud IS NOT NULL
            AND orig_before IS NOT NULL AND orig_after IS NOT NULL
            AND dest_before IS NOT NULL AND dest_after IS NOT NULL, false) THEN 'inserted'
        ELSE 'rejected' END AS outcome
    FROM ledger
), newcomers AS (
    SELECT id, min(calendar_date) AS first_day
    FROM (SELECT unnest([orig_id, dest_id]) AS id, * FROM judged WHERE outcome = 'inserted')
    WHERE id NOT IN (SELECT account_id FROM dim_account)
    GROUP BY id
)
SELECT calendar_date,
    count(*) FILTER (outcome = 'already_loaded') AS already_loaded,
    count(*) FILTER (outcome = 'rejected') AS rejected,
    count(*) FILTER (outcome = 'inserted') AS inserted,
    sum(if(outcome = 'inserted', amount, 0)) AS inserted_amount,
    (SELECT count(*) FROM newcomers WHERE first_day = calendar_date) AS new_accounts
FROM judged
GROUP BY calendar_date
