WITH signals AS (
    SELECT DISTINCT *,
        coalesce(dest_id NOT LIKE 'M%' AND dest_after::DECIMAL(20, 2) - dest_before
            <> if(type_code = 'CASH_IN', -amount, amount), false) AS gap,
        coalesce(orig_before > 0 AND orig_after = 0, false) AS emptied,
        ((step - 1) % 24 + 24) % 24 < 6 AS off_hours,
        coalesce(amount >= 150, false) AS high_value
    FROM ledger
), current_versions AS (
    SELECT * FROM dim_account WHERE is_current_row = 1
    QUALIFY effective_from_date = max(effective_from_date) OVER (PARTITION BY account_id)
)
SELECT transaction_key, orig_id, amount,
    gap::INT + emptied::INT + off_hours::INT + high_value::INT AS signal_count,
    nullif(concat_ws(',', if(gap, 'LEDGER_GAP', NULL), if(emptied, 'EMPTIED', NULL),
        if(off_hours, 'OFF_HOURS', NULL), if(high_value, 'HIGH_VALUE', NULL)), '')
        AS reason_code_list,
    activity_band
FROM signals LEFT JOIN current_versions ON account_id = orig_id
WHERE signal_count >= 1
