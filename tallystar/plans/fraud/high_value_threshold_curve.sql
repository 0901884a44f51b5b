WITH curve AS (
    SELECT DISTINCT transaction_amount AS threshold, count(*) OVER upwards AS flagged,
        count(*) FILTER (is_fraud = 1) OVER upwards AS hits,
        count(*) FILTER (is_fraud = 1) OVER () AS frauds
    FROM fact_transaction JOIN dim_transaction_type USING (transaction_type_key)
    WHERE is_fraud_capable = 1 AND transaction_amount IS NOT NULL
    WINDOW upwards AS (ORDER BY transaction_amount DESC)
)
SELECT threshold, flagged, hits AS true_positives,
    ((20000 * hits::HUGEINT + frauds) // nullif(2 * frauds, 0)
        * 0.01)::DECIMAL(5, 2) AS recall_pct,
    ((20000 * hits::HUGEINT + flagged) // nullif(2 * flagged, 0)
        * 0.01)::DECIMAL(5, 2) AS precision_pct,
    row_number() OVER (ORDER BY hits / (flagged + frauds) DESC, threshold DESC) = 1 AS is_best
FROM curve
