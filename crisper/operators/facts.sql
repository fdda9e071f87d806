-- The fact table: each lot paired with each inventory line of its product.
-- uses: lots, perishable_lines
SELECT
    product_id,
    lots.category,
    date_received,
    stock_quantity,
    units_sold,
    weather_temp,
    weather_humidity,
    predicted_waste_risk
FROM lots
JOIN perishable_lines USING (product_id)
