-- Feed rows that are low on a perishable on a hot, humid day.
-- uses: current_feed_rows, day_weather
SELECT
    store_id, product_id, day, inventory_level,
    meantemp AS weather_temp, humidity AS weather_humidity
FROM current_feed_rows
JOIN day_weather USING (day)
WHERE perishable AND inventory_level < 50 AND predicted_waste_risk = 'High'
