WITH signals AS (
    SELECT DISTINCT *,
        coalesce(dest_id NOT LIKE 'M%' AND dest_after::DECIMAL(20, 2) - dest_before
            <> if(type_code = 'CASH_IN', -amount, amount), false) AS gap,
        coalesce(orig_before > 0 AND orig_after = 0, false) AS emptied,
        ((step - 1) % 24 + 24) % 24 < 6 AS off_hours,
        coalesce(amount >= 150, false) AS high_value
    FROM ledger
)
SELECT transaction_key, gap AS has_receiver_ledger_gap, emptied AS has_account_emptied,
    off_hours AS is_off_hours, high_value AS is_high_value,
    gap::INT + emptied::INT + off_hours::INT + high_value::INT AS signal_count,
    signal_count >= 1 AS scorecard_flag, coalesce(is_flagged_fraud, false) AS baseline_flag
FROM signals
