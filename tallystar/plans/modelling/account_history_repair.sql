WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY effective_from_date)
        - row_number() OVER (
            PARTITION BY account_id, account_class, activity_band ORDER BY effective_from_date
        ) AS island
    FROM dim_account
), runs AS (
    SELECT account_id, min(effective_from_date) AS start, count(*) AS merged_versions,
        arg_max(islands, effective_from_date) AS kept,
        lead(min(effective_from_date)) OVER (
            PARTITION BY account_id ORDER BY min(effective_from_date)
        ) AS next_start
    FROM islands
    GROUP BY account_id, account_class, activity_band, island
)
SELECT account_id, start AS effective_from_date,
    coalesce(next_start, DATE '9999-12-31') AS effective_to_date,
    next_start IS NULL AS is_current_row,
    kept.account_key, kept.account_class, kept.activity_band, kept.total_txn_count, merged_versions,
    merged_versions > 1 OR kept.effective_to_date <> effective_to_date
        OR (kept.is_current_row = 1) <> is_current_row AS was_changed
FROM runs
