WITH written AS (
    SELECT date_key, concat(
        transaction_key, '|',
        date_key, '|',
        transaction_type_key, '|',
        orig_account_key, '|',
        dest_account_key, '|',
        risk_signal_key, '|',
        location_key, '|',
        transaction_amount, '|',
        orig_balance_before, '|',
        orig_balance_after, '|',
        dest_balance_before, '|',
        dest_balance_after, '|',
        orig_balance_delta, '|',
        dest_balance_delta, '|',
        orig_ledger_variance, '|',
        dest_ledger_variance, '|',
        balance_drain_ratio, '|',
        (is_fraud <> 0)::INT, '|',
        (is_flagged_fraud <> 0)::INT, '|',
        (is_account_emptied <> 0)::INT
    ) AS line
    FROM fact_transaction
)
SELECT date_key // 100 AS day_key, count(*) AS row_count,
    sum(('0x' || md5(line)[:15])::BIGINT)::DECIMAL(38, 0) AS checksum
FROM written
GROUP BY ALL
