WITH amounts AS (
    SELECT type_code, transaction_amount AS amount, false AS is_feed
    FROM fact_transaction JOIN dim_transaction_type USING (transaction_type_key)
    WHERE transaction_amount >= 0
    UNION ALL
    SELECT type_code, amount, true FROM (SELECT DISTINCT * FROM ledger) WHERE amount >= 0
), sizes AS (
    SELECT type_code, count(*) FILTER (NOT is_feed) AS baseline_rows,
        count(*) FILTER (is_feed) AS feed_rows,
        list(amount ORDER BY amount) FILTER (NOT is_feed) AS baseline
    FROM amounts GROUP BY ALL HAVING baseline_rows > 0 AND feed_rows > 0
), cuts AS (
    SELECT type_code, [baseline[(i * baseline_rows + 9) // 10] FOR i IN range(1, 10)] AS cuts
    FROM sizes
), binned AS (
    SELECT type_code, is_feed, len([cut FOR cut IN cuts IF cut < amount]) AS bin
    FROM amounts JOIN cuts USING (type_code)
), shares AS (
    SELECT type_code, baseline_rows, feed_rows,
        (count(*) FILTER (NOT is_feed) + 0.5) / (baseline_rows + 5) AS expected,
        (count(*) FILTER (is_feed) + 0.5) / (feed_rows + 5) AS observed
    FROM (SELECT type_code, baseline_rows, feed_rows, unnest(range(10)) AS bin FROM sizes)
    LEFT JOIN binned USING (type_code, bin)
    GROUP BY type_code, baseline_rows, feed_rows, bin
)
SELECT type_code, baseline_rows, feed_rows,
    sum((observed - expected) * ln(observed / expected)) AS psi
FROM shares
GROUP BY ALL
