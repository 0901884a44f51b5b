SELECT 'dim_date' AS table_name, count(*) AS rows_loaded,
    count(*) FILTER (is_weekend <> 0) +
        count(*) FILTER (is_business_hour <> 0) +
        count(*) FILTER (is_simulated_calendar <> 0) AS true_flags,
    19 * count(*) - count(date_key) - count(step_number) - count(calendar_datetime)
        - count(calendar_date) - count(hour_of_day) - count(day_of_month)
        - count(simulation_day) - count(day_of_week) - count(day_name)
        - count(week_of_year) - count(month_number) - count(month_name)
        - count(quarter_number) - count(year_number) - count(is_weekend)
        - count(is_business_hour) - count(day_part) - count(is_simulated_calendar)
        - count(dw_load_ts) AS null_cells
FROM dim_date
UNION ALL
SELECT 'dim_transaction_type' AS table_name, count(*) AS rows_loaded,
    count(*) FILTER (is_fraud_capable <> 0) +
        count(*) FILTER (is_revenue_bearing <> 0) AS true_flags,
    8 * count(*) - count(transaction_type_key) - count(type_code)
        - count(type_name) - count(fund_direction) - count(counterparty_class)
        - count(is_fraud_capable) - count(is_revenue_bearing) - count(dw_load_ts) AS null_cells
FROM dim_transaction_type
UNION ALL
SELECT 'dim_account' AS table_name, count(*) AS rows_loaded,
    count(*) FILTER (is_current_row <> 0) AS true_flags,
    14 * count(*) - count(account_key) - count(account_id) - count(account_class)
        - count(first_seen_step) - count(last_seen_step) - count(total_txn_count)
        - count(total_txn_amount) - count(sent_txn_count) - count(received_txn_count)
        - count(activity_band) - count(effective_from_date) - count(effective_to_date)
        - count(is_current_row) - count(dw_load_ts) AS null_cells
FROM dim_account
UNION ALL
SELECT 'dim_risk_signal' AS table_name, count(*) AS rows_loaded,
    count(*) FILTER (has_receiver_ledger_gap <> 0) +
        count(*) FILTER (has_account_emptied <> 0) +
        count(*) FILTER (is_off_hours <> 0) + count(*) FILTER (is_high_value <> 0) AS true_flags,
    10 * count(*) - count(risk_signal_key) - count(has_receiver_ledger_gap)
        - count(has_account_emptied) - count(is_off_hours) - count(is_high_value)
        - count(signal_count) - count(reason_code_list) - count(risk_score)
        - count(risk_tier) - count(dw_load_ts) AS null_cells
FROM dim_risk_signal
UNION ALL
SELECT 'dim_location' AS table_name, count(*) AS rows_loaded,
    count(*) FILTER (is_unknown_member <> 0) AS true_flags,
    7 * count(*) - count(location_key) - count(country_code) - count(country_name)
        - count(region_name) - count(city_name) - count(is_unknown_member)
        - count(dw_load_ts) AS null_cells
FROM dim_location
UNION ALL
SELECT 'fact_transaction' AS table_name, count(*) AS rows_loaded,
    count(*) FILTER (is_fraud <> 0) + count(*) FILTER (is_flagged_fraud <> 0) +
        count(*) FILTER (is_account_emptied <> 0) AS true_flags,
    21 * count(*) - count(transaction_key) - count(date_key)
        - count(transaction_type_key) - count(orig_account_key)
        - count(dest_account_key) - count(risk_signal_key) - count(location_key)
        - count(transaction_amount) - count(orig_balance_before)
        - count(orig_balance_after) - count(dest_balance_before)
        - count(dest_balance_after) - count(orig_balance_delta)
        - count(dest_balance_delta) - count(orig_ledger_variance)
        - count(dest_ledger_variance) - count(balance_drain_ratio) - count(is_fraud)
        - count(is_flagged_fraud) - count(is_account_emptied) - count(dw_load_ts) AS null_cells
FROM fact_transaction
