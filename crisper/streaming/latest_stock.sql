-- The latest known stock of each store and product.
-- uses: feed_rows
SELECT
    store_id, product_id, day, message_id, inventory_level, units_sold,
    inventory_level - units_sold AS closing_stock
FROM feed_rows
QUALIFY row_number() OVER (
    PARTITION BY store_id, product_id ORDER BY day DESC, message_id DESC, line_pos DESC
) = 1
