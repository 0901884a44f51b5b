WITH outcomes AS (
    SELECT transaction_amount, is_fraud,
        unnest([
            'fraud_scorecard', 'top_value_days', 'merchant_revenue_trend', 'band_fraud_exposure'
        ]) AS report,
        unnest([
            if(signal_count IS NULL, 'UNKNOWN_SIGNALS', NULL),
            CASE WHEN calendar_date IS NULL THEN 'UNKNOWN_DATE'
                WHEN type_code IS NULL THEN 'UNKNOWN_TYPE' END,
            CASE WHEN calendar_date IS NULL THEN 'UNKNOWN_DATE'
                WHEN type_code IS NULL THEN 'UNKNOWN_TYPE'
                WHEN is_revenue_bearing <> 1 THEN 'NOT_REVENUE'
                WHEN receiver.account_key IS NULL THEN 'UNKNOWN_RECEIVER'
                WHEN receiver.account_class IS DISTINCT FROM 'MERCHANT'
                    THEN 'RECEIVER_NOT_MERCHANT' END,
            CASE WHEN sender.account_key IS NULL THEN 'UNKNOWN_SENDER'
                WHEN sender.is_current_row <> 1 THEN 'EXPIRED_SENDER' END
        ]) AS reason
    FROM fact_transaction
    LEFT JOIN dim_date USING (date_key)
    LEFT JOIN dim_transaction_type USING (transaction_type_key)
    LEFT JOIN dim_risk_signal USING (risk_signal_key)
    LEFT JOIN dim_account sender ON sender.account_key = orig_account_key
    LEFT JOIN dim_account receiver ON receiver.account_key = dest_account_key
)
SELECT report, coalesce(reason, 'COUNTED') AS outcome, count(*) AS transaction_count,
    sum(coalesce(transaction_amount, 0)) AS total_amount,
    count(*) FILTER (is_fraud = 1) AS fraud_count
FROM outcomes
GROUP BY ALL
