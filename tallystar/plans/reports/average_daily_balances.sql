WITH dated AS (SELECT *, DATE '2024-01-01' + floor((step - 1) / 24)::INT AS day FROM ledger),
reports AS (
    SELECT orig_id AS account_id, orig_after AS balance, day, step, transaction_key, 0 AS side
    FROM dated
    UNION ALL SELECT dest_id, dest_after, day, step, transaction_key, 1 FROM dated
), closes AS (
    SELECT account_id, day, last(balance ORDER BY step, transaction_key, side) AS balance
    FROM reports WHERE account_id NOT LIKE 'M%' AND balance IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT account_id,
        unnest(generate_series(min(day), (SELECT max(day) FROM dated), INTERVAL 1 DAY))::DATE AS day
    FROM closes GROUP BY account_id
), accounts AS (
    SELECT account_id, count(*) AS days, (sum(balance)::DECIMAL(34, 2) * 100)::HUGEINT AS cents,
        min(balance) AS min_daily_balance, arg_max(balance, day) AS closing_balance
    FROM days ASOF JOIN closes USING (account_id, day)
    GROUP BY ALL
)
SELECT account_id, days AS day_count,
    (sign(cents) * sign(days) * ((2 * abs(cents) + abs(days)) // nullif(2 * abs(days), 0))
        * 0.01)::DECIMAL(18, 2) AS avg_daily_balance,
    min_daily_balance, closing_balance
FROM accounts
