WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
), grouped AS (
    SELECT doc_id, text_sha256, min(doc_id) OVER same_text AS keep_id, count(*) OVER same_text AS group_size
    FROM digests
    WINDOW same_text AS (PARTITION BY text_sha256)
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256,
    2 * keep_id <= (SELECT min(doc_id) + max(doc_id) FROM documents) AS in_history
FROM grouped
