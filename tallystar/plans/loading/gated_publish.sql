WITH stored (table_name, key, required, fails_check, amount) AS (
    SELECT 'dim_date', date_key, [UNPACK(COLUMNS(*)::VARCHAR)],
        hour_of_day NOT BETWEEN 0 AND 23 OR month_number NOT BETWEEN 1 AND 12, NULL::DECIMAL(18, 2)
    FROM dim_date
    UNION ALL
    SELECT 'dim_transaction_type', transaction_type_key, [UNPACK(COLUMNS(*)::VARCHAR)], false, NULL
    FROM dim_transaction_type
    UNION ALL
    SELECT 'dim_account', account_key,
        [UNPACK(COLUMNS(* EXCLUDE (first_seen_step, last_seen_step))::VARCHAR)],
        account_class NOT IN ('CUSTOMER', 'MERCHANT'), NULL
    FROM dim_account
    UNION ALL
    SELECT 'dim_risk_signal', risk_signal_key,
        [UNPACK(COLUMNS(* EXCLUDE reason_code_list)::VARCHAR)], false, NULL
    FROM dim_risk_signal
    UNION ALL
    SELECT 'dim_location', location_key, [UNPACK(COLUMNS('key|member|load')::VARCHAR)], false, NULL
    FROM dim_location
    UNION ALL
    SELECT 'fact_transaction', transaction_key,
        [UNPACK(COLUMNS(* EXCLUDE balance_drain_ratio)::VARCHAR)],
        transaction_amount < 0, transaction_amount
    FROM fact_transaction
), migration AS (
    SELECT *, list_count(required) < len(required) AS has_null,
        count(*) OVER (PARTITION BY table_name, key) > 1 AS shares_key
    FROM stored
), increment AS (
    SELECT [UNPACK(COLUMNS(* EXCLUDE (balance_drain_ratio, operator_note))::VARCHAR)] AS required,
        list_count(required) < len(required) AS has_null,
        round(transaction_amount, 2) AS amount, amount < 0 AS fails_check,
        count(*) OVER (PARTITION BY transaction_key) > 1 OR transaction_key IN (
            SELECT key FROM migration m
            WHERE table_name = 'fact_transaction'
                AND (m.shares_key OR m.has_null OR m.fails_check) IS NOT true
        ) AS shares_key
    FROM staged_facts
    WHERE coalesce(abs(round(COLUMNS('amount|before|after|delta|variance'), 2)), 0)
        < 10000000000000000
), offered AS (
    SELECT *, (shares_key OR has_null OR fails_check) IS NOT true AS is_sound
    FROM (
        SELECT 1 AS release, * FROM migration
        UNION ALL BY NAME SELECT 2 AS release, * FROM increment
    )
), attempts AS (
    SELECT release, release_name, attempt, count(is_sound) AS offered_rows,
        count(*) FILTER (shares_key) AS key_breaks, count(*) FILTER (has_null) AS null_breaks,
        count(*) FILTER (fails_check) AS check_breaks,
        coalesce(bool_and(is_sound), true) AS published
    FROM (VALUES (1, 'MIGRATION'), (2, 'INCREMENT')) AS releases (release, release_name)
    CROSS JOIN (VALUES (1), (2)) AS tries (attempt)
    LEFT JOIN (SELECT *, unnest(if(is_sound, [1, 2], [1])) AS attempt FROM offered)
        USING (release, attempt)
    WHERE attempt = 1 OR release IN (SELECT release FROM offered WHERE NOT is_sound)
    GROUP BY ALL
)
SELECT attempts.* EXCLUDE release, count(is_sound) AS visible_rows,
    coalesce(sum(amount), 0) AS visible_amount
FROM attempts LEFT JOIN offered ON is_sound AND offered.release < attempts.release + published::INT
GROUP BY ALL
