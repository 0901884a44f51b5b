WITH counts AS (
    SELECT transaction_key, count(*) AS variants
    FROM (SELECT DISTINCT * EXCLUDE (dw_load_ts) FROM fact_transaction)
    GROUP BY ALL
)
SELECT transaction_key, dw_load_ts, transaction_amount,
    count(*) OVER (PARTITION BY transaction_key) AS copies, variants
FROM fact_transaction JOIN counts USING (transaction_key)
QUALIFY row_number() OVER (
    PARTITION BY transaction_key ORDER BY dw_load_ts DESC, transaction_amount DESC NULLS LAST
) = 1
