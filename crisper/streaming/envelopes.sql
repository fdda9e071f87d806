-- Each feed message once, with its file name and lines if its body is usable.
WITH parsed AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM chunk_messages
)
SELECT
    message_id, enqueued_at, body,
    document ->> '$.file' AS file_name,
    regexp_split_to_array(document ->> '$.data', '\r?\n') AS lines,
    coalesce(
        json_type(document, '$.file') = 'VARCHAR' AND file_name <> ''
        AND json_type(document, '$.data') = 'VARCHAR' AND lines <> [''],
        false
    ) AS usable
FROM parsed
