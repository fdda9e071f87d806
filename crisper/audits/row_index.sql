-- Each inventory line's place in day, store and product order.
-- uses: inventory_lines
SELECT line_no, day, row_number() OVER (
    ORDER BY day NULLS FIRST, store_id NULLS FIRST, product_id NULLS FIRST, line_no
) AS row_id
FROM inventory_lines
