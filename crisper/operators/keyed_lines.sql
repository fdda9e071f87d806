-- The inventory lines that name a store, a product and a day.
-- uses: inventory_lines
SELECT *
FROM inventory_lines
WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND day IS NOT NULL
