-- Alerts and alerted products under other limits.
-- uses: facts
WITH temperatures AS (SELECT unnest([20, 25, 30]) AS temp_above),
climates AS (SELECT *, unnest([70, 80, 90]) AS humidity_above FROM temperatures),
settings AS (SELECT *, unnest([5, 50, 100]) AS stock_below FROM climates)
SELECT settings.*, count(product_id) AS alert_rows, count(DISTINCT product_id) AS products
FROM settings
LEFT JOIN facts
    ON weather_temp > temp_above
    AND weather_humidity > humidity_above
    AND stock_quantity < stock_below
GROUP BY ALL
