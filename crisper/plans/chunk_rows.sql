-- Every row of every chunk.
-- uses: perishable_lines, inventory_chunks
SELECT
    chunk_name, day, store_id, product_id, category, store_region, inventory_level, l.units_sold,
    units_ordered, demand_forecast, price, discount, weather_condition, holiday_promotion,
    competitor_pricing, seasonality
FROM perishable_lines l
JOIN inventory_chunks USING (day)
