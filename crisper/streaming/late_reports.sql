-- Per day, the stores' reports and how many were late or resent.
-- uses: feed_lines
SELECT
    day,
    count(*) AS reports,
    count(*) FILTER (delay > 1) AS late_reports,
    count(*) FILTER (messages > 1) AS resent_reports,
    max(delay)::INTEGER AS max_delay_days
FROM (
    SELECT day, min(enqueued_at)::DATE - day AS delay, count(DISTINCT message_id) AS messages
    FROM feed_lines
    WHERE reason IS NULL
    GROUP BY store_id, day
)
GROUP BY day
