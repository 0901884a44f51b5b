WITH gates (table_name, rule, violations) AS (
    SELECT 'dim_date', 'primary_key', count(*) - count(DISTINCT date_key)
    FROM dim_date
    UNION ALL
    SELECT 'dim_date', 'not_null',
        19 * count(*) - count(date_key) - count(step_number) - count(calendar_datetime)
            - count(calendar_date) - count(hour_of_day) - count(day_of_month)
            - count(simulation_day) - count(day_of_week) - count(day_name)
            - count(week_of_year) - count(month_number) - count(month_name)
            - count(quarter_number) - count(year_number) - count(is_weekend)
            - count(is_business_hour) - count(day_part) - count(is_simulated_calendar)
            - count(dw_load_ts)
    FROM dim_date
    UNION ALL
    SELECT 'dim_transaction_type', 'primary_key', count(*) - count(DISTINCT transaction_type_key)
    FROM dim_transaction_type
    UNION ALL
    SELECT 'dim_transaction_type', 'not_null',
        8 * count(*) - count(transaction_type_key) - count(type_code)
            - count(type_name) - count(fund_direction) - count(counterparty_class)
            - count(is_fraud_capable) - count(is_revenue_bearing) - count(dw_load_ts)
    FROM dim_transaction_type
    UNION ALL
    SELECT 'dim_account', 'primary_key', count(*) - count(DISTINCT account_key)
    FROM dim_account
    UNION ALL
    SELECT 'dim_account', 'not_null',
        12 * count(*) - count(account_key) - count(account_id) - count(account_class)
            - count(total_txn_count) - count(total_txn_amount) - count(sent_txn_count)
            - count(received_txn_count) - count(activity_band) - count(effective_from_date)
            - count(effective_to_date) - count(is_current_row) - count(dw_load_ts)
    FROM dim_account
    UNION ALL
    SELECT 'dim_risk_signal', 'primary_key', count(*) - count(DISTINCT risk_signal_key)
    FROM dim_risk_signal
    UNION ALL
    SELECT 'dim_risk_signal', 'not_null',
        9 * count(*) - count(risk_signal_key) - count(has_receiver_ledger_gap)
            - count(has_account_emptied) - count(is_off_hours) - count(is_high_value)
            - count(signal_count) - count(risk_score) - count(risk_tier)
            - count(dw_load_ts)
    FROM dim_risk_signal
    UNION ALL
    SELECT 'dim_location', 'primary_key', count(*) - count(DISTINCT location_key)
    FROM dim_location
    UNION ALL
    SELECT 'dim_location', 'not_null',
        3 * count(*) - count(location_key) - count(is_unknown_member)
            - count(dw_load_ts)
    FROM dim_location
    UNION ALL
    SELECT 'fact_transaction', 'primary_key', count(*) - count(DISTINCT transaction_key)
    FROM fact_transaction
    UNION ALL
    SELECT 'fact_transaction', 'not_null',
        20 * count(*) - count(transaction_key) - count(date_key)
            - count(transaction_type_key) - count(orig_account_key)
            - count(dest_account_key) - count(risk_signal_key) - count(location_key)
            - count(transaction_amount) - count(orig_balance_before)
            - count(orig_balance_after) - count(dest_balance_before)
            - count(dest_balance_after) - count(orig_balance_delta)
            - count(dest_balance_delta) - count(orig_ledger_variance)
            - count(dest_ledger_variance) - count(is_fraud) - count(is_flagged_fraud)
            - count(is_account_emptied) - count(dw_load_ts)
    FROM fact_transaction
    UNION ALL
    SELECT 'dim_date', 'chk_hour', count(*) FROM dim_date WHERE hour_of_day NOT BETWEEN 0 AND 23
    UNION ALL
    SELECT 'dim_date', 'chk_month', count(*) FROM dim_date WHERE month_number NOT BETWEEN 1 AND 12
    UNION ALL
    SELECT 'dim_account', 'chk_account_class', count(*)
    FROM dim_account WHERE account_class NOT IN ('CUSTOMER', 'MERCHANT')
    UNION ALL
    SELECT 'fact_transaction', 'chk_amount', count(*)
    FROM fact_transaction WHERE transaction_amount < 0
)
SELECT *, violations = 0 AS passed FROM gates
