-- The daily inventory with the feed merged in.
-- uses: daily_rows, current_feed_rows
WITH batch AS (
    SELECT *, struct_pack(inventory_level, units_sold, units_ordered, price) AS stored
    FROM daily_rows
), feed AS (
    SELECT *, struct_pack(inventory_level, units_sold, units_ordered, price) AS sent
    FROM current_feed_rows
)
SELECT
    store_id, product_id, day,
    unnest(coalesce(sent, stored)),
    CASE
        WHEN message_id IS NULL THEN 'kept'
        WHEN line_no IS NULL THEN 'inserted'
        WHEN sent IS NOT DISTINCT FROM stored THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM batch
FULL JOIN feed USING (store_id, product_id, day)
