WITH scored AS (
    SELECT if(is_fraud = 1, 1, 0) AS fraud, if(is_flagged_fraud = 1, 1, 0) AS baseline,
        if(signal_count >= 1, 1, 0) AS scorecard
    FROM fact_transaction JOIN dim_risk_signal USING (risk_signal_key)
), models (model, hits, frauds, predicted) AS (
    SELECT 'baseline_control', sum(fraud * baseline), sum(fraud), sum(baseline) FROM scored
    UNION ALL
    SELECT 'four_signal_scorecard', sum(fraud * scorecard), sum(fraud), sum(scorecard) FROM scored
)
SELECT model, hits::BIGINT AS true_positives, frauds::BIGINT AS total_frauds,
    ((20000 * hits::HUGEINT + frauds) // nullif(2 * frauds, 0)
        * 0.01)::DECIMAL(5, 2) AS recall_pct,
    ((20000 * hits::HUGEINT + predicted) // nullif(2 * predicted, 0)
        * 0.01)::DECIMAL(5, 2) AS precision_pct
FROM models
