-- The facts aligned by sorted row number.
-- uses: perishable_receipts, perishable_lines, clean_weather
SELECT
    row_id, r.category, date_received, stock_quantity, units_sold,
    meantemp AS weather_temp,
    humidity AS weather_humidity,
    CASE
        WHEN meantemp > 25 AND humidity > 80 THEN 'High'
        WHEN meantemp > 20 AND humidity > 70 THEN 'Medium'
        ELSE 'Low'
    END AS predicted_waste_risk
FROM (
    SELECT *, row_number() OVER (ORDER BY product_name NULLS FIRST, line_no) AS row_id
    FROM perishable_receipts
) r
JOIN (
    SELECT *, row_number() OVER (ORDER BY store_id NULLS FIRST, line_no) AS row_id
    FROM perishable_lines
) USING (row_id)
LEFT JOIN (
    SELECT *, row_number() OVER (ORDER BY day NULLS FIRST, row_no) AS row_id FROM clean_weather
) USING (row_id)
