WITH dated AS (
    SELECT DISTINCT transaction_key, orig_id, dest_id,
        DATE '2024-01-01' + floor((step - 1) / 24)::INT AS calendar_date
    FROM ledger
), winners AS (
    SELECT calendar_date AS day, a.*
    FROM (SELECT DISTINCT calendar_date FROM dated)
    JOIN dim_account a ON effective_from_date <= calendar_date AND calendar_date < effective_to_date
    QUALIFY effective_from_date = max(effective_from_date) OVER (PARTITION BY account_id, day)
)
SELECT transaction_key, calendar_date,
    o.account_key AS orig_account_key, o.activity_band AS orig_activity_band,
    d.account_key AS dest_account_key, d.account_class AS dest_account_class
FROM dated
LEFT JOIN winners o ON o.account_id = orig_id AND o.day = calendar_date
LEFT JOIN winners d ON d.account_id = dest_id AND d.day = calendar_date
