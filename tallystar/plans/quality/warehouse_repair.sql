WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY effective_from_date)
        - row_number() OVER (
            PARTITION BY account_id, account_class, activity_band ORDER BY effective_from_date
        ) AS island
    FROM dim_account
), runs AS (
    SELECT account_id, min(effective_from_date) AS start,
        arg_max(account_key, effective_from_date) AS merged_key
    FROM islands GROUP BY account_id, account_class, activity_band, island
), latest AS (
    SELECT * FROM fact_transaction
    WHERE transaction_amount >= 0
        AND COLUMNS(* EXCLUDE (location_key, balance_drain_ratio)) IS NOT NULL
        AND date_key IN (SELECT date_key FROM dim_date)
        AND transaction_type_key IN (SELECT transaction_type_key FROM dim_transaction_type)
        AND risk_signal_key IN (SELECT risk_signal_key FROM dim_risk_signal)
        AND orig_account_key IN (SELECT account_key FROM dim_account)
        AND dest_account_key IN (SELECT account_key FROM dim_account)
    QUALIFY dw_load_ts = max(dw_load_ts) OVER (PARTITION BY transaction_key)
), kept AS (
    FROM (SELECT DISTINCT * FROM latest) QUALIFY count(*) OVER (PARTITION BY transaction_key) = 1
), moves AS (
    SELECT account_key, date_key AS hour, coalesce(
        arg_max(merged_key, start) FILTER (start <= calendar_date), arg_min(merged_key, start)
    ) AS merged_key
    FROM (SELECT unnest([orig_account_key, dest_account_key]) AS account_key, date_key FROM kept)
    JOIN dim_date USING (date_key) JOIN dim_account USING (account_key) JOIN runs USING (account_id)
    GROUP BY ALL
)
SELECT kept.* REPLACE (
    sender.merged_key AS orig_account_key,
    receiver.merged_key AS dest_account_key,
    if(location_key IN (SELECT location_key FROM dim_location), location_key, -1) AS location_key,
    is_fraud <> 0 AS is_fraud,
    is_flagged_fraud <> 0 AS is_flagged_fraud,
    is_account_emptied <> 0 AS is_account_emptied
)
FROM kept
JOIN moves sender ON sender.account_key = orig_account_key AND sender.hour = date_key
JOIN moves receiver ON receiver.account_key = dest_account_key AND receiver.hour = date_key
