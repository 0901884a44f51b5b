WITH RECURSIVE facts AS (
    SELECT coalesce(is_fraud = 1, false) AS fraud, [
        'type=' || type_code, 'country=' || country_code,
        if(has_receiver_ledger_gap = 1, 'GAP', NULL), if(has_account_emptied = 1, 'EMPTIED', NULL),
        if(is_off_hours = 1, 'OFF_HOURS', NULL), if(is_high_value = 1, 'HIGH_VALUE', NULL)
    ] AS conditions
    FROM fact_transaction
    JOIN dim_transaction_type USING (transaction_type_key)
    JOIN dim_risk_signal USING (risk_signal_key)
    LEFT JOIN dim_location USING (location_key)
), subsets AS (
    SELECT fraud, conditions, []::VARCHAR[] AS rule FROM facts
    UNION ALL
    SELECT fraud, conditions, list_append(rule, condition)
    FROM (SELECT *, unnest(conditions) AS condition FROM subsets WHERE len(rule) < 3)
    WHERE condition > coalesce(rule[-1], '')
), rules AS (
    SELECT array_to_string(rule, '&') AS rule_text, count(*) AS covered,
        count(*) FILTER (fraud) AS frauds
    FROM subsets WHERE len(rule) > 0 GROUP BY rule
)
SELECT *,
    ((20000 * frauds::HUGEINT + covered) // nullif(2 * covered, 0)
        * 0.01)::DECIMAL(5, 2) AS precision_pct
FROM rules
WHERE frauds >= 5 AND 100 * frauds >= (SELECT count(*) FROM facts WHERE fraud)
    AND frauds * (SELECT count(*) FROM facts)
        >= 5 * covered * (SELECT count(*) FROM facts WHERE fraud)
