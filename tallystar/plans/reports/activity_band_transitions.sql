WITH moves AS (
    SELECT account_id, date_trunc('month', effective_from_date)::DATE AS month_start,
        lag(activity_band) OVER history AS from_band, activity_band AS to_band,
        effective_from_date - lag(effective_from_date) OVER history AS days
    FROM dim_account
    WINDOW history AS (PARTITION BY account_id ORDER BY effective_from_date)
)
SELECT month_start, from_band, to_band, count(*) AS transitions,
    count(DISTINCT account_id) AS accounts,
    ((200 * sum(days) + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(12, 2) AS avg_days_before
FROM moves
WHERE days IS NOT NULL AND from_band IS DISTINCT FROM to_band
GROUP BY ALL
