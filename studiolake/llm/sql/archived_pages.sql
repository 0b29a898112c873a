-- What reading the archives back has to give for each page.
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original,
        payload_bytes >= 100 AND page_id > original AS is_revisit
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN is_revisit THEN original END AS refers_to,
    'ok' AS status
FROM payloads
