-- Per store and month, the orders after which the next morning's stock did not rise.
-- uses: daily_rows
WITH placed AS (
    SELECT a.*, b.inventory_level <= a.inventory_level - a.units_sold AS missed
    FROM daily_rows a
    JOIN daily_rows b
        ON b.store_id = a.store_id AND b.product_id = a.product_id AND b.day = a.day + 1
    WHERE a.units_ordered > 0 AND a.units_sold BETWEEN 0 AND a.inventory_level
        AND b.inventory_level >= 0
)
SELECT
    store_id,
    date_trunc('month', day)::DATE AS month_start,
    count(*) AS orders,
    count(*) FILTER (missed) AS missed_orders,
    sum(units_ordered)::BIGINT AS units_ordered,
    sum(if(missed, units_ordered, 0))::BIGINT AS missed_units
FROM placed
GROUP BY ALL
