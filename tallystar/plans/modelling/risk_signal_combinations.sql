WITH signals AS (
    SELECT DISTINCT *,
        coalesce(dest_id NOT LIKE 'M%' AND dest_after::DECIMAL(20, 2) - dest_before
            <> if(type_code = 'CASH_IN', -amount, amount), false) AS gap,
        coalesce(orig_before > 0 AND orig_after = 0, false) AS emptied,
        ((step - 1) % 24 + 24) % 24 < 6 AS off_hours,
        coalesce(amount >= 150, false) AS high_value
    FROM ledger
), combinations AS (
    SELECT n AS risk_signal_key, n >= 8 AS gap, n % 8 >= 4 AS emptied, n % 4 >= 2 AS off_hours,
        n % 2 = 1 AS high_value
    FROM range(16) AS numbers (n)
), usage AS (SELECT gap, emptied, off_hours, high_value, count(*) AS uses FROM signals GROUP BY ALL)
SELECT risk_signal_key, gap AS has_receiver_ledger_gap, emptied AS has_account_emptied,
    off_hours AS is_off_hours, high_value AS is_high_value,
    gap::INT + emptied::INT + off_hours::INT + high_value::INT AS signal_count,
    nullif(concat_ws(',', if(gap, 'LEDGER_GAP', NULL), if(emptied, 'EMPTIED', NULL),
        if(off_hours, 'OFF_HOURS', NULL), if(high_value, 'HIGH_VALUE', NULL)), '')
        AS reason_code_list,
    25 * signal_count AS risk_score,
    ['NONE', 'LOW', 'MEDIUM', 'HIGH', 'CRITICAL'][signal_count + 1] AS risk_tier,
    coalesce(uses, 0) AS transaction_count
FROM combinations LEFT JOIN usage USING (gap, emptied, off_hours, high_value)
