WITH levels AS (
    SELECT ['TOTAL', 'COUNTRY', 'REGION', 'CITY'][depth + 1] AS geo_level,
        if(depth >= 1, l.country_code, NULL) AS country_code,
        if(depth >= 2, l.region_name, NULL) AS region_name,
        if(depth >= 3, l.city_name, NULL) AS city_name,
        count(*) AS facts, sum(coalesce(transaction_amount, 0)) AS total_amount,
        count(DISTINCT orig_account_key) AS senders, count(*) FILTER (is_fraud = 1) AS frauds
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM fact_transaction)
    LEFT JOIN dim_location l USING (location_key)
    GROUP BY ALL
)
SELECT geo_level, country_code, region_name, city_name, facts AS transaction_count, total_amount,
    senders, frauds AS fraud_count,
    ((2000000 * frauds::HUGEINT + facts) // nullif(2 * facts, 0)
        * 0.0001)::DECIMAL(7, 4) AS fraud_rate_pct
FROM levels
