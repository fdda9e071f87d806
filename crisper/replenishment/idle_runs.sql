-- Runs of three or more days on which a perishable was in stock and none was sold.
-- uses: daily_rows
WITH idle AS (
    SELECT
        *,
        day - (row_number() OVER (PARTITION BY store_id, product_id ORDER BY day))::INTEGER AS run
    FROM daily_rows
    WHERE perishable AND inventory_level > 0 AND units_sold = 0
)
SELECT
    store_id, product_id,
    min(day) AS first_day,
    max(day) AS last_day,
    count(*)::INTEGER AS episode_days,
    min(inventory_level) AS idle_units,
    sum(greatest(units_ordered, 0))::BIGINT AS units_ordered
FROM idle
GROUP BY store_id, product_id, run
HAVING count(*) >= 3
