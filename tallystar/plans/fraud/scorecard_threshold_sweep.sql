WITH measures AS (
    SELECT risk_signal_key, 'signal_count' AS measure_name, signal_count AS value
    FROM dim_risk_signal
    UNION ALL SELECT risk_signal_key, 'risk_score', risk_score FROM dim_risk_signal
), facts AS (
    SELECT measure_name, value, coalesce(is_fraud = 1, false) AS fraud, transaction_amount
    FROM fact_transaction JOIN measures USING (risk_signal_key)
), matrix AS (
    SELECT measure_name, cutoff,
        count(*) FILTER (value >= cutoff AND fraud) AS tp,
        count(*) FILTER (value >= cutoff AND NOT fraud) AS fp,
        count(*) FILTER (value < cutoff AND fraud) AS fn,
        count(*) FILTER (value < cutoff AND NOT fraud) AS tn,
        coalesce(sum(transaction_amount) FILTER (value >= cutoff AND fraud), 0) AS caught
    FROM (SELECT DISTINCT measure_name, value AS cutoff FROM measures)
    LEFT JOIN facts USING (measure_name)
    GROUP BY ALL
)
SELECT measure_name, cutoff, tp AS true_positives, fp AS false_positives,
    fn AS false_negatives, tn AS true_negatives,
    ((20000 * tp::HUGEINT + (tp + fn)) // nullif(2 * (tp + fn), 0)
        * 0.01)::DECIMAL(5, 2) AS recall_pct,
    ((20000 * tp::HUGEINT + (tp + fp)) // nullif(2 * (tp + fp), 0)
        * 0.01)::DECIMAL(5, 2) AS precision_pct,
    caught AS fraud_amount_caught
FROM matrix
