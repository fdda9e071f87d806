-- Each perishable receipt once per weather row of its day, with its risk.
-- uses: perishable_receipts, clean_weather
SELECT
    product_id,
    category,
    date_received,
    stock_quantity,
    meantemp AS weather_temp,
    humidity AS weather_humidity,
    CASE
        WHEN meantemp > 25 AND humidity > 80 THEN 'High'
        WHEN meantemp > 20 AND humidity > 70 THEN 'Medium'
        ELSE 'Low'
    END AS predicted_waste_risk
FROM perishable_receipts
LEFT JOIN clean_weather ON day = date_received
