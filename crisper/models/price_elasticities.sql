-- Each product's least-squares line of log sales on log net price.
-- uses: daily_rows
WITH fitted AS (
    SELECT
        product_id,
        count(*) AS row_count,
        count(*) >= 10 AND max(net_price) > 1.001 * min(net_price) AS is_defined,
        regr_slope(ln(units_sold), ln(net_price)) AS slope,
        regr_intercept(ln(units_sold), ln(net_price)) AS level
    FROM (SELECT *, price * (1 - discount / 100) AS net_price FROM daily_rows)
    WHERE units_sold > 0 AND price > 0 AND isfinite(price) AND discount BETWEEN 0 AND 99
    GROUP BY product_id
)
SELECT
    product_id, row_count,
    if(is_defined, slope, NULL) AS elasticity,
    if(is_defined, level, NULL) AS intercept
FROM fitted
