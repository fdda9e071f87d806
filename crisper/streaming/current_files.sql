-- The rows of each file's latest version.
-- uses: feed_rows
SELECT
    file_name, line_pos, message_id, versions,
    day, store_id, product_id, inventory_level, units_sold
FROM feed_rows
JOIN (
    SELECT file_name, max(message_id) AS message_id, count(*) AS versions
    FROM envelopes
    WHERE usable
    GROUP BY file_name
) USING (file_name, message_id)
