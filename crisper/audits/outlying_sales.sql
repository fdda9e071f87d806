-- Daily rows over five median deviations from their product's median.
-- uses: daily_rows
WITH centred AS (
    SELECT
        store_id, product_id, day, units_sold,
        median(units_sold) OVER (PARTITION BY product_id) AS median_units
    FROM daily_rows
    WHERE units_sold IS NOT NULL
)
SELECT *, median(abs(units_sold - median_units)) OVER (PARTITION BY product_id) AS median_deviation
FROM centred
QUALIFY median_deviation > 0 AND abs(units_sold - median_units) > 5 * median_deviation
