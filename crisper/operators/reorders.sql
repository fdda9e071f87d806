-- Each product's least-cost reorder.
-- uses: facts
SELECT
    product_id,
    avg(stock_quantity) AS mean_stock,
    avg(units_sold) AS mean_units_sold,
    avg(weather_temp) AS mean_temp,
    CASE
        WHEN mean_units_sold <= mean_stock THEN 0
        ELSE ceil(round(mean_units_sold - mean_stock, 9))
    END::BIGINT AS recommended_reorder,
    CASE
        WHEN recommended_reorder IS NULL THEN 'no_data'
        WHEN mean_temp IS NULL THEN 'no_cost'
        WHEN round(mean_temp, 9) < 0 THEN 'unbounded'
        WHEN round(mean_temp, 9) = 0 THEN 'tied'
        ELSE 'optimal'
    END AS status
FROM facts
GROUP BY product_id
