-- Unbroken runs of sold-out days.
-- uses: daily_rows
WITH sold_out AS (
    SELECT
        *,
        day - (row_number() OVER (PARTITION BY store_id, product_id ORDER BY day))::INTEGER AS run
    FROM daily_rows
    WHERE units_sold >= inventory_level
)
SELECT
    store_id, product_id,
    min(day) AS first_day,
    max(day) AS last_day,
    count(*)::INTEGER AS episode_days,
    sum(units_sold)::BIGINT AS units_sold,
    sum(greatest(demand_forecast - units_sold, 0)) AS lost_units
FROM sold_out
GROUP BY store_id, product_id, run
