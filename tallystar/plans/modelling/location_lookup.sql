SELECT DISTINCT transaction_key, coalesce(l.location_key, -1) AS location_key,
    country_code, country_name, region_name, city_name,
    coalesce(is_unknown_member = 1, true) AS is_unknown_member,
    CASE WHEN location_id IS NULL THEN 'MISSING' WHEN l.location_key IS NULL THEN 'UNMATCHED'
        ELSE 'MATCHED' END AS lookup_result
FROM ledger LEFT JOIN dim_location l ON l.location_key = location_id
