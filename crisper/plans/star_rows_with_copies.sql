-- Each distinct row of the star schema's three tables, and how often it stands there.
-- uses: facts, product_dimension, date_dimension
SELECT
    table_name, product_id, product_name, category, unit_price, date_received, stock_quantity,
    units_sold, weather_temp, weather_humidity, predicted_waste_risk, count(*) AS copies
FROM (
    SELECT 'fact_inventory' AS table_name, * FROM facts
    UNION ALL BY NAME
    SELECT 'dim_products' AS table_name, * FROM product_dimension
    UNION ALL BY NAME
    SELECT 'dim_dates' AS table_name, day AS date_received FROM date_dimension
)
GROUP BY ALL
