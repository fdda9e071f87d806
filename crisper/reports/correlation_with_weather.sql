-- Per product, the correlation of sales with temperature and humidity.
-- uses: daily_rows, day_weather
SELECT
    product_id,
    count(*) AS row_count,
    CASE WHEN count(*) >= 3 AND count(DISTINCT units_sold) > 1 AND count(DISTINCT meantemp) > 1
        THEN corr(units_sold, meantemp)
    END AS temp_correlation,
    CASE WHEN count(*) >= 3 AND count(DISTINCT units_sold) > 1 AND count(DISTINCT humidity) > 1
        THEN corr(units_sold, humidity)
    END AS humidity_correlation
FROM daily_rows
JOIN day_weather USING (day)
WHERE units_sold IS NOT NULL AND isfinite(meantemp) AND isfinite(humidity)
GROUP BY product_id
