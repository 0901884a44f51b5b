SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
    if(original = page_id, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to,
    NULL::VARCHAR AS problem
FROM (
    SELECT page_id, payload,
        if(strlen(payload) >= 100, min(page_id) OVER (PARTITION BY payload), page_id) AS original
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
