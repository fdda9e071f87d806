-- Stretches of over 48 hours in which a store was not heard.
-- uses: feed_lines
WITH heard AS (
    SELECT DISTINCT store_id, enqueued_at AS last_heard FROM feed_lines WHERE reason IS NULL
), stretches AS (
    SELECT
        *,
        lead(last_heard) OVER (PARTITION BY store_id ORDER BY last_heard) AS heard_again,
        epoch_us(coalesce(heard_again, (SELECT max(enqueued_at) FROM chunk_messages)))
            - epoch_us(last_heard) AS microseconds
    FROM heard
)
SELECT store_id, last_heard, heard_again, microseconds // 3600000000 AS silent_hours
FROM stretches
WHERE microseconds > 48 * 3600000000
