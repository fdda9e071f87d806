-- Each spoiled lot with the stores that reported its product while it was in date.
-- uses: receipt_lines, daily_rows
WITH shelf_lives AS (
    SELECT product_id, arg_max(shelf_life_days, line_no) AS shelf_life
    FROM product_terms
    WHERE shelf_life_days >= 1 AND purchase_cents >= 1 AND sale_cents >= 1
    GROUP BY product_id
), spoiled_lots AS (
    SELECT line_no AS receipt_line_no, product_id, date_received, coalesce(shelf_life, 3) AS days
    FROM receipt_lines
    LEFT JOIN shelf_lives USING (product_id)
    WHERE line_no IN (SELECT receipt_line_no FROM spoilage_labels WHERE spoiled = 1)
)
SELECT
    receipt_line_no, store_id, product_id, date_received,
    min(day) AS first_day,
    max(day) AS last_day,
    coalesce(sum(units_sold) FILTER (units_sold > 0), 0)::BIGINT AS units_sold,
    last(inventory_level - units_sold ORDER BY day) AS closing_stock
FROM spoiled_lots
JOIN daily_rows USING (product_id)
WHERE day - date_received BETWEEN 0 AND days - 1
GROUP BY ALL
