-- Per store and shared day, how the feed differs from the batch file.
-- uses: daily_rows, current_feed_rows
WITH batch AS (
    SELECT *, [inventory_level, units_sold, units_ordered] AS counts
    FROM daily_rows
    WHERE perishable
), feed AS (
    SELECT *, [inventory_level, units_sold, units_ordered] AS counts
    FROM current_feed_rows
    WHERE perishable
)
SELECT
    store_id, day,
    count(*) FILTER (message_id IS NULL) AS batch_only,
    count(*) FILTER (line_no IS NULL) AS feed_only,
    count(*) FILTER (batch.counts IS NOT DISTINCT FROM feed.counts) AS equal_rows,
    count(*) - batch_only - feed_only - equal_rows AS differing_rows,
    sum(coalesce(feed.units_sold, 0) - coalesce(batch.units_sold, 0))::BIGINT AS units_difference
FROM batch
FULL JOIN feed USING (store_id, product_id, day)
WHERE day IN (SELECT day FROM batch INTERSECT SELECT day FROM feed)
GROUP BY store_id, day
