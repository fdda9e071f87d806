-- Overnight stock losses per category and risk.
-- uses: daily_rows, day_weather
WITH nights AS (
    SELECT a.*, a.inventory_level - a.units_sold + a.units_ordered - b.inventory_level AS loss
    FROM daily_rows a
    JOIN daily_rows b
        ON b.store_id = a.store_id AND b.product_id = a.product_id AND b.day = a.day + 1
    WHERE a.inventory_level >= 0 AND a.units_sold >= 0 AND a.units_ordered >= 0
        AND b.inventory_level >= 0
)
SELECT
    category,
    coalesce(predicted_waste_risk, 'Low') AS predicted_waste_risk,
    count(*) AS nights,
    sum(greatest(loss, 0))::BIGINT AS units_lost,
    sum(greatest(-loss, 0))::BIGINT AS units_found,
    sum(inventory_level)::BIGINT AS opening_units
FROM nights
LEFT JOIN day_weather USING (day)
GROUP BY ALL
