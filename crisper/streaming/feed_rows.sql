-- The typed inventory rows that the feed carries.
-- uses: feed_lines
SELECT
    message_id,
    line_pos,
    file_name,
    day,
    store_id,
    product_id,
    category,
    store_region,
    try_cast(inventory_level AS BIGINT) AS inventory_level,
    try_cast(units_sold AS BIGINT) AS units_sold,
    try_cast(units_ordered AS BIGINT) AS units_ordered,
    try_cast(demand_forecast AS DOUBLE) AS demand_forecast,
    try_cast(price AS DOUBLE) AS price,
    try_cast(discount AS INTEGER) AS discount,
    weather_condition,
    try_cast(holiday_promotion AS INTEGER) AS holiday_promotion,
    try_cast(competitor_pricing AS DOUBLE) AS competitor_pricing,
    seasonality
FROM feed_lines
WHERE reason IS NULL
