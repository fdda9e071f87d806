-- Each faulty inventory line with all its faults.
-- uses: keyed_lines, daily_rows
WITH screened AS (
    SELECT line_no, concat_ws(
        ',',
        CASE WHEN day IS NULL THEN 'bad_date' END,
        CASE WHEN store_id IS NULL OR product_id IS NULL THEN 'missing_id' END,
        CASE WHEN inventory_level IS NULL OR units_sold IS NULL THEN 'missing_count' END,
        CASE WHEN least(inventory_level, units_sold, units_ordered) < 0 THEN 'negative_count' END,
        CASE WHEN units_sold > inventory_level THEN 'oversold' END,
        CASE WHEN price <= 0 THEN 'bad_price' END,
        CASE WHEN discount < 0 OR discount > 100 THEN 'bad_discount' END,
        CASE WHEN line_no IN (SELECT line_no FROM keyed_lines EXCEPT SELECT line_no FROM daily_rows)
            THEN 'superseded'
        END
    ) AS reasons
    FROM inventory_lines
)
SELECT * FROM screened WHERE reasons <> ''
