-- The last feed row of each store, product and day.
-- uses: feed_rows
SELECT *, category IN ('Fruits & Vegetables', 'Dairy', 'Seafood', 'Groceries') AS perishable
FROM feed_rows
QUALIFY row_number() OVER (
    PARTITION BY store_id, product_id, day ORDER BY message_id DESC, line_pos DESC
) = 1
