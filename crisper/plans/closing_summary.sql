-- Each product's figures after the closing run.
-- uses: bundle_facts
SELECT
    product_id,
    count(*) AS fact_rows,
    CASE
        WHEN product_id IS NULL THEN NULL
        WHEN avg(units_sold) <= avg(stock_quantity) THEN 0
        ELSE ceil(round(avg(units_sold) - avg(stock_quantity), 9))
    END::BIGINT AS recommended_reorder,
    count(*) FILTER (stock_quantity < 50 AND weather_temp > 25 AND weather_humidity > 80)
        AS alert_rows,
    count(*) - count(stock_quantity) AS missing_stock_rows,
    NOT EXISTS (SELECT 1 FROM bundle_facts WHERE stock_quantity IS NULL) AS quality_passed
FROM bundle_facts
GROUP BY product_id
