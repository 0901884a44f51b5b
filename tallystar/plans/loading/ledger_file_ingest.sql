WITH split AS (
    SELECT line_id,
        [trim(field, ' ' || chr(9) || chr(13)) FOR field IN string_split(line_text, ',')] AS f
    FROM ledger_lines
), checked AS (
    SELECT *, CASE
        WHEN f IS NULL OR f = [''] THEN 'BLANK'
        WHEN f[1] = 'transaction_key' THEN 'HEADER'
        WHEN len(f) <> 13 THEN 'FIELD_COUNT'
        WHEN list_contains(f[1:12], '') THEN 'MISSING'
        WHEN NOT (
            regexp_full_match(f[1], '-?[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL
            AND regexp_full_match(f[2], '-?[0-9]+') AND try_cast(f[2] AS INT) IS NOT NULL
            AND (f[13] = ''
                OR regexp_full_match(f[13], '-?[0-9]+') AND try_cast(f[13] AS BIGINT) IS NOT NULL)
            AND list_bool_and([regexp_full_match(money, '-?[0-9]{1,16}(\.[0-9]{1,2})?')
                FOR money IN [f[4], f[6], f[7], f[9], f[10]]])
            AND f[11] IN ('0', '1') AND f[12] IN ('0', '1')
        ) THEN 'BAD_VALUE'
        WHEN try_cast(f[4] AS DECIMAL(18, 2)) < 0 THEN 'NEGATIVE'
    END AS defect
    FROM split
), judged AS (
    SELECT line_id, coalesce(defect, if(
            line_id = min(line_id) OVER (PARTITION BY defect, try_cast(f[1] AS BIGINT)),
            'OK', 'DUPLICATE')) AS status, f
    FROM checked
)
SELECT line_id, status, f[1]::BIGINT AS transaction_key, f[2]::INT AS step, f[3] AS type_code,
    f[4]::DECIMAL(18, 2) AS amount, f[5] AS orig_id, f[8] AS dest_id, f[11] = '1' AS is_fraud,
    nullif(f[13], '')::BIGINT AS location_id
FROM (SELECT line_id, status, if(status = 'OK', f, NULL) AS f FROM judged)
